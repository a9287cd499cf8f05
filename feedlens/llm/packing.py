"""Pack tokenized documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are hash-partitioned into
shards, which is the only shuffle and also mixes them. Within a shard:

1. Long documents are split into full windows, and each piece goes to the shortest tier it fits.
2. From the longest tier down, pieces are packed into windows, longest first.
3. A window's remaining capacity is filled with the longest pieces that fit, taken from the shorter
   tiers. If too much padding would remain, one more piece is split to fill the window.
4. Windows of the same tier and similar attention cost are grouped into training steps.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.batches import iter_rows, slice_batches, to_batches
from feedlens.llm.byte_bpe import ByteBpe
from feedlens.llm.frames import shard_count, sanitized_text
from feedlens.llm.vocabularies import read_vocabulary

SHARD_BYTES = 4 << 20
ID_BYTES = 4

_length = attrgetter("length")
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("doc_id", "copy", "start", "length", "doc_tokens"), pa.int64()
        ),
        **dict.fromkeys(
            ("sequence_id", "offset", "context", "step_id", "device"), pa.int64()
        ),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class BatchLayout:
    """The shape of the training batches.

    ``tiers`` are the context sizes in ascending order, each a multiple of the previous one. Windows
    of the longest tier allow ``slack`` padding tokens to avoid splitting a piece; shorter windows
    are always full. Per step, each of the ``devices`` gets as many tokens as the longest tier holds.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    slack: int = 4
    devices: int = 8

    def __post_init__(self) -> None:
        if not self.tiers or min(self.tiers) < 1 or self.devices < 1 or self.slack < 0:
            raise ValueError(
                "Tiers and devices must be positive, and slack must not be negative"
            )
        if any(
            curr <= prev or curr % prev
            for prev, curr in zip(self.tiers, self.tiers[1:])
        ):
            raise ValueError("Each tier must be a larger multiple of the one before")


class Piece(NamedTuple):
    """A span of ``length`` tokens from ``start``. ``document`` indexes the document pool."""

    length: int
    document: int
    start: int


def _fill_window(
    pending: list[Piece], context_size: int, max_padding: int
) -> list[Piece]:
    """Pop and return the pieces for one window from ``pending``, which is sorted by length."""
    window, remaining = [], context_size
    while num_candidates := bisect_right(pending, remaining, key=_length):
        window.append(pending.pop(num_candidates - 1))
        remaining -= window[-1].length
    if remaining > max_padding and pending:
        length, doc_index, start = pending.pop()
        window.append(Piece(remaining, doc_index, start + length - remaining))
        insort(pending, Piece(length - remaining, doc_index, start))
    return window


def pack_windows(
    doc_lengths: Sequence[int], layout: BatchLayout
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into windows, grouped by tier.

    Every window except the last one packed is full to within ``layout.slack``. Each window starts
    with the longest pending piece, which determines its tier.
    """
    max_context = layout.tiers[-1]
    pending = sorted(
        Piece(min(max_context, length - start), doc_index, start)
        for doc_index, length in enumerate(doc_lengths)
        for start in range(0, length, max_context)
    )
    windows = {context: [] for context in layout.tiers}
    while pending:
        context = layout.tiers[bisect_left(layout.tiers, pending[-1].length)]
        window = _fill_window(
            pending, context, layout.slack if context == max_context else 0
        )
        windows[
            context if sum(map(_length, window)) == context else max_context
        ].append(window)
    return windows


def attention_cost(window: Iterable[Piece]) -> int:
    """Return the sum of squared piece lengths, since tokens attend only within their piece."""
    return sum(piece.length**2 for piece in window)


def balance_steps(
    windows: Sequence[list[Piece]], context_size: int, layout: BatchLayout
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group one tier's windows into steps and assign each window to a device.

    Each step takes consecutive windows by attention cost and assigns them to devices in snake
    order to avoid stragglers. The last step may be partial.
    """
    sorted_windows = sorted(windows, key=attention_cost, reverse=True)
    device_order = [*range(layout.devices), *reversed(range(layout.devices))]
    windows_per_step = layout.devices * layout.tiers[-1] // context_size
    for start in range(0, len(sorted_windows), windows_per_step):
        step = enumerate(sorted_windows[start : start + windows_per_step])
        yield [(device_order[i % len(device_order)], window) for i, window in step]


def _iter_document_pools(
    documents: Iterable[tuple], token_threshold: int
) -> Iterator[list[tuple]]:
    """Yield lists of documents to pack together: one per shard, unless it is heavily oversized."""
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += len(document[-1])
        if num_tokens >= token_threshold:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _pack_shard(
    shard: int, pools: Iterable[list[tuple]], layout: BatchLayout
) -> Iterator[tuple]:
    """Yield one row per piece of a shard. Sequence and step ids start at ``shard * 2**32``."""
    sequence_ids = count(shard << 32)
    step_ids = count(shard << 32)
    for pool in pools:
        windows_by_tier = pack_windows([len(ids) for *_, ids in pool], layout)
        sequences = (
            (window, next(sequence_ids), context, step_id, device)
            for context, windows in windows_by_tier.items()
            for step, step_id in zip(balance_steps(windows, context, layout), step_ids)
            for device, window in step
        )
        for window, sequence_id, *metadata in sequences:
            offset = 0
            for length, doc_index, start in window:
                doc_id, copy, ids = pool[doc_index]
                payload = ids[start : start + length].tobytes()
                yield doc_id, copy, start, length, len(
                    ids
                ), sequence_id, offset, *metadata, payload
                offset += length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: BatchLayout = BatchLayout(),
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and assign every token to exactly one piece.

    A piece has ``doc_id``, ``start``, ``length`` and ``doc_tokens``; its ``sequence_id`` and
    ``offset`` in that sequence; the sequence's ``context``, ``step_id`` and ``device``; and its
    ``ids`` as little-endian 32-bit integers. The result is independent of input partitioning.

    Null or empty text encodes to just ``eos_id``. Rows with duplicate or null ids are all packed,
    with a zero-based index in ``copy``. Texts may have any length, and other columns are ignored.
    """
    tokenizer = ByteBpe(read_vocabulary(tokenizer_path).decode())
    eos = np.array([eos_id], np.uint32)

    def tokenize_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, doc_rows in groupby(rows, itemgetter(1)):
            copy_indices = count()
            for text, duplicates in groupby(doc_rows, itemgetter(2)):
                ids = np.concatenate((tokenizer.encode(text), eos), dtype="<u4")
                yield from ((doc_id, next(copy_indices), ids) for _ in duplicates)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(slice_batches(batches), "shard", "doc_id", "text")
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            pools = _iter_document_pools(tokenize_rows(shard_rows), 2 * shard_bytes)
            yield from to_batches(_pack_shard(shard, pools, layout), _PIECE_SCHEMA)

    num_shards = shard_count(docs, shard_bytes)
    num_partitions = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
        .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))
        .repartitionById(num_partitions, (F.col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its context size and piece ``lengths``."""
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id", "context", "step_id", "device").agg(
        sorted_pieces["length"].alias("lengths"),
        F.rpad(token_ids, (F.col("context") * ID_BYTES).cast("int"), padding).alias(
            "ids"
        ),
    )
