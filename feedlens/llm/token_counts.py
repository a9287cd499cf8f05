"""Compute exact token counts for every prefix of a text using dynamic programming.

A token sequence is the byte-pair encoding (BPE) of its text if and only if every adjacent pair
re-encodes to the same two tokens. So among the tokens that are suffixes of a prefix, exactly one
can follow the last token of the preceding prefix, and the count is that prefix's count plus one.

Truncating a text can change its last tokens, so these counts cannot be derived from the offsets of
a single encoding. Once the counts are stored, ``tokens_in_prefix`` and ``longest_prefix_within``
answer truncation queries in SQL, without a tokenizer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import slice_batches
from feedlens.llm.frames import sanitized_text
from feedlens.llm.vocabularies import read_vocabulary

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MEMO_ENTRIES = 600_000
MEMO_WORD_CHARS = 32

# No token contains a space after a non-space character, so each match is encoded independently.
_SPACED_WORD = re.compile(" +[^ ]*")
_PROBE = (
    "  Probe:  \N{LATIN SMALL LIGATURE FI}rst,\tunreasonably\n\nlong 1234 \U0001f9ee  "
)


class PrefixTokenCounter(dict):
    """Counts tokens for each prefix of a text. The dict itself caches the tables of recent words.

    A word's table has two signed bytes per character: the token count delta at that position, and
    the length of the token that ends there.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self.scores = scores
        self.neighbours: dict[tuple[str, int], bool] = {}
        self.entries: dict[str, bytes] = {}

    def counts(self, text: str) -> np.ndarray:
        """Return the token counts of ``text[:0]``, ``text[:1]`` and so on, up to the full text."""
        words = _SPACED_WORD.findall(" " + text.replace(SPACE_MARK, " "))
        tables = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int8)
        counts = tables[::2].cumsum(dtype=np.int32)
        # The tokenizer does not prepend its leading space to an empty text.
        counts[0] = 0
        return counts

    def __missing__(self, word: str) -> bytes:
        cached_len = min(len(word) - 1, MEMO_WORD_CHARS)
        while cached_len and word[:cached_len] not in self:
            cached_len -= 1
        table = bytearray(self[word[:cached_len]] if cached_len else b"")
        entries = self.entries
        for pos in range(cached_len, len(word)):
            last = pos and pos - table[-1]
            context = word[last and last - table[2 * last - 1] : pos + 1]
            table += entries.get(context) or self._entry(word, table, context, last)
        packed = bytes(table)
        if len(word) <= MEMO_WORD_CHARS:
            _cache_put(self, word, packed)
        return packed

    def _entry(self, word: str, table: bytearray, context: str, last: int) -> bytes:
        """Compute the next entry of a word's table. ``last`` is the start of its last token so far.

        If ``last`` is still a token boundary afterwards, the earlier tokens are unchanged. The
        entry can then be cached by its ``context`` of two tokens and one character.
        """
        end = len(table) // 2 + 1
        for start in range(end - 1, -1, -1):
            in_vocab = word[start:end] in self.scores
            if in_vocab or start == end - 1:
                prev_token_len = start and table[2 * start - 1]
                if self._can_follow(word[start - prev_token_len : end], prev_token_len):
                    break
        num_tokens = 1 if in_vocab else len(word[start].encode())
        entry = bytes(((num_tokens - sum(table[2 * start :: 2])) % 256, end - start))
        while start > last:
            start -= table[2 * start - 1]
        if start == last:
            _cache_put(self.entries, context, entry)
        return entry

    def _can_follow(self, pair: str, split: int) -> bool:
        """Check that ``pair`` encodes to the token before ``split``, if any, and the one after."""
        is_valid = self.neighbours.get((pair, split))
        if is_valid is None:
            is_valid = self._merged(pair) == (
                [pair[:split], pair[split:]] if split else [pair]
            )
            _cache_put(self.neighbours, (pair, split), is_valid)
        return is_valid

    def _merged(self, short: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        parts, get_score = list(short), self.scores.get
        pair_scores = [
            get_score(short[pos : pos + 2], -math.inf) for pos in range(len(short) - 1)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            pos = pair_scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del pair_scores[pos]
            for left in (pos - 1, pos):
                if 0 <= left < len(pair_scores):
                    pair_scores[left] = get_score(
                        parts[left] + parts[left + 1], -math.inf
                    )
        return parts


def _cache_put(cache: dict, key: object, value: object) -> None:
    if len(cache) >= MEMO_ENTRIES:
        cache.clear()
    cache[key] = value


def load_merge_scores(model_path: str) -> dict[str, float]:
    """Load the merge score of each piece in a SentencePiece BPE model.

    The model must use byte fallback and no normalization. Others give wrong counts and are rejected.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(model_path)
    )
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    scores = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(model.vocab_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    expected = [len(model.encode(_PROBE[:end])) for end in range(len(_PROBE) + 1)]
    spans_words = any(" " in piece.lstrip(" ") for piece in scores)
    if spans_words or PrefixTokenCounter(scores).counts(_PROBE).tolist() != expected:
        raise ValueError(f"{model_path} is not a plain BPE model with byte fallback")
    return scores


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each row, without a shuffle.

    ``prefix_tokens[k]`` is the token count of the first ``k`` characters, excluding BOS and EOS
    tokens. Strings such as ``<s>`` are ordinary text. A null text is treated as empty and gives
    ``[0]``. IDs may be null or duplicated, texts may be any length, and other columns are ignored.
    """
    scores = docs.sparkSession.sparkContext.broadcast(load_merge_scores(model_path))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixTokenCounter(scores.value)
        for batch in slice_batches(batches):
            doc_counts = [counter.counts(text) for text in batch["text"].to_pylist()]
            offsets = np.cumsum([0, *map(len, doc_counts)], dtype=np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "prefix_tokens": pa.ListArray.from_arrays(
                    offsets, np.concatenate(doc_counts)
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        count_partition, "doc_id long, n_bytes long, prefix_tokens array<int>"
    )


def tokens_in_prefix(
    prefix_tokens: Column, chars: int | Column | None = None
) -> Column:
    """Return the token count of the first ``chars`` characters, or of the full text by default."""
    text_length = F.size(prefix_tokens) - 1
    return F.get(prefix_tokens, F.least(F.lit(chars).cast("int"), text_length)).cast(
        "long"
    )


def longest_prefix_within(prefix_tokens: Column, budget: int | Column) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic: adding a character can lower the count, so the result may lie beyond
    the first prefix that exceeds the budget.
    """
    lengths = F.transform(
        prefix_tokens, lambda tokens, chars: F.when(tokens <= budget, chars)
    )
    full_length = F.when(
        tokens_in_prefix(prefix_tokens) <= budget, F.size(prefix_tokens) - 1
    )
    return full_length.otherwise(F.array_max(lengths)).cast("long")
