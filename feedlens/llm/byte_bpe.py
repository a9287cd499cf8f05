"""Encode text with a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

``tokenizers`` tracks the offsets of every token, which makes it about three times as slow as
``tiktoken``. Standard vocabularies, for which both produce the same ids, therefore use ``tiktoken``.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The ByteLevel pre-tokenizer's split regex. The group lets words match without backtracking.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    visible_map = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return visible_map | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }


def _is_standard_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on the default regex and applies merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or (model.get("type"), pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ):
        return False
    matching_flags = ("single_word", "lstrip", "rstrip")
    nonstandard_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            added_token[flag]
            for added_token in config["added_tokens"]
            for flag in matching_flags
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(nonstandard_options) and merged_ids == list(
        range(256, 256 + len(merged_ids))
    )


class ByteBpe:
    """Encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Instances can be pickled until their first use.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        config = json.loads(definition)
        self.special = {
            added_token["content"]: added_token["id"]
            for added_token in config["added_tokens"]
        }
        char_to_byte = _build_char_to_byte_map()
        self.ranks = {
            bytes(map(char_to_byte.__getitem__, token)): token_id
            for token, token_id in (
                config["model"]["vocab"] if _is_standard_bpe(config) else {}
            ).items()
            if token not in self.special
        }

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text as a uint32 array."""
        if self.ranks:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive whitespace characters.
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )
