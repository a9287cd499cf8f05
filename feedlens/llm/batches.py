"""Helpers for iterating over a task's Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BATCH_ROWS = 4096
KEY_TYPE = pa.struct({"id": pa.int64(), "tag": pa.int64()})


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``column`` data."""
    for batch in batches:
        if batch.num_rows:
            byte_lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            boundaries = (
                np.flatnonzero(
                    np.diff(byte_lengths.cumsum(dtype=np.int64) // SLICE_BYTES)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield each row as a tuple of the given columns."""
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns))


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows to a single record batch."""
    columns = zip(*rows) if rows else [[]] * len(schema)
    arrays = [
        pa.array(values, data_type) for values, data_type in zip(columns, schema.types)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Lazily convert rows to record batches. Batches are sized by row count, so rows should be small."""
    rows = iter(rows)
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield to_batch(chunk, schema)


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with equal keys. Keys must not be null.

    This is much cheaper than a grouped map when there are many small groups.
    """
    slices, current_key = [], None
    for batch in filter(len, batches):
        key_changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
        starts = [
            0,
            *np.flatnonzero(np.any([*map(np.asarray, key_changes)], axis=0)) + 1,
        ]
        group_keys = iter_rows([batch.select(keys).take(starts)], *keys)
        for group_key, (start, end) in zip(
            group_keys, pairwise([*starts, batch.num_rows])
        ):
            if slices and group_key != current_key:
                yield pa.Table.from_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = group_key
    if slices:
        yield pa.Table.from_batches(slices)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
