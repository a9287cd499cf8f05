"""Locate tokenizer files. Operators read them once and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()
