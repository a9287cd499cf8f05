"""Compute word shingle sets and the corpus-wide document frequency of each shingle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from feedlens.llm.batches import KEY_TYPE, to_batch
from feedlens.llm.frames import row_key, shard_count, sanitized_text

SHARD_BYTES = 4 << 20
BITS_IN_BUCKET = 28

# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "tokens": pa.binary(),
        "counts": pa.binary(),
    }
)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct ``width``-word shingles, ASCII-lowercased.

    A text shorter than ``width`` words produces one shingle, and one with no words produces none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            (shingles ^ shingles >> 29) + hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Encode 32-bit integers with byte stream split, so that small values compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).tobytes(order="F")


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(4, -1).tobytes(order="F"), "<u4"
    )


def _unpack_token_counts(
    tallies: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed token counts into parallel arrays of shards, tokens and counts."""
    low_bits = [
        _from_byte_planes(deltas).cumsum(dtype=np.int64)
        for deltas in tallies["tokens"].to_pylist()
    ]
    counts, sizes = map(_from_byte_planes, tallies["counts"].to_pylist()), [
        *map(len, low_bits)
    ]
    shards, buckets = (
        tallies[name].to_numpy().repeat(sizes) for name in ("shard", "bucket")
    )
    low_bits, counts = (
        np.concatenate([np.empty(0, np.int64), *chunks])
        for chunks in (low_bits, counts)
    )
    return shards, buckets << BITS_IN_BUCKET | low_bits, counts


def _pack_token_counts(
    shards: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Delta-encode each ascending run of tokens with the same shard and bucket into one row."""
    buckets, low_bits = np.divmod(tokens, 1 << BITS_IN_BUCKET)
    run_starts = np.flatnonzero(
        np.diff(shards, prepend=-1) | np.diff(buckets, prepend=-1)
    )
    deltas, counts = np.diff(low_bits, prepend=0), np.minimum(counts, 2**32 - 1)
    deltas[run_starts] = low_bits[run_starts]
    rows = [
        (
            shards[start],
            buckets[start],
            _to_byte_planes(deltas[start:end]),
            _to_byte_planes(counts[start:end]),
        )
        for start, end in pairwise([*run_starts, len(tokens)])
    ]
    return pa.table(to_batch(rows, _TOKEN_COUNT_SCHEMA))


def _sum_repeated_token_counts(tallies: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each shard's tokens with global totals above 1."""
    shards, tokens, counts = _unpack_token_counts(tallies)
    token_indices = np.unique(tokens, return_inverse=True)[1]
    totals = np.bincount(token_indices, counts)[token_indices]
    return _pack_token_counts(
        shards[totals > 1], tokens[totals > 1], totals[totals > 1]
    )


def map_with_frequencies(
    docs: DataFrame,
    width: int,
    map_fn: Callable[[str, np.ndarray, np.ndarray, np.ndarray], Sequence],
    schema: pa.Schema,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's ``key`` and ``map_fn(text, shingles, tokens, frequencies)``.

    A shingle's token is the high bits of its hash, which identify a bucket and an offset within it.
    Its frequency is that token's count across all shingle sets. Token collisions are rare and can
    only overcount, so a frequency of 1 guarantees that the shingle is unique to its document.

    Shingles are never shuffled as individual rows. Each shard emits one packed row of counts per
    bucket, regardless of shingle frequency, and receives totals only for repeated tokens.
    """
    num_shards = shard_count(docs, shard_bytes)
    dropped_bits = 64 - BITS_IN_BUCKET - (num_shards - 1).bit_length()

    def iter_shingle_sets(
        shard: pa.Table,
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        for text in shard["text"].to_pylist():
            shingles = shingle_set(text, width)
            yield text, shingles, (shingles >> dropped_bits).view(np.int64)

    def count_tokens(shard: pa.Table) -> pa.Table:
        all_tokens = np.concatenate([tokens for *_, tokens in iter_shingle_sets(shard)])
        tokens, counts = np.unique(all_tokens, return_counts=True)
        return _pack_token_counts(
            np.full(len(tokens), shard["shard"][0].as_py()), tokens, counts
        )

    def map_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        _, repeated_tokens, counts = _unpack_token_counts(totals.sort_by("bucket"))
        repeated_tokens = np.append(repeated_tokens, np.iinfo(np.int64).max)
        counts = np.append(counts, 1)
        rows = []
        for text, shingles, tokens in iter_shingle_sets(shard):
            indices = repeated_tokens.searchsorted(tokens)
            frequencies = np.where(
                repeated_tokens[indices] == tokens, counts[indices], 1
            )
            rows.append(map_fn(text, shingles, tokens, frequencies))
        return pa.table(to_batch(rows, schema)).append_column(
            "key", shard["key"].cast(KEY_TYPE)
        )

    def group_by_shard() -> GroupedData:
        texts = docs.select(row_key("doc_id", "text").alias("key"), sanitized_text())
        return texts.withColumn(
            "shard", F.pmod(F.xxhash64("key"), F.lit(num_shards))
        ).groupBy("shard")

    partial_counts = group_by_shard().applyInArrow(
        count_tokens, from_arrow_schema(_TOKEN_COUNT_SCHEMA)
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_repeated_token_counts, partial_counts.schema
    )
    output_schema = from_arrow_schema(schema.append(pa.field("key", KEY_TYPE)))
    return (
        group_by_shard()
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(map_shard, output_schema)
    )
