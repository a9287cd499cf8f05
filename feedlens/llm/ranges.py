"""Range partitioning with explicit boundaries that are available to every task.

Spark's built-in range partitioning does not expose its boundaries. Explicit boundaries allow a row
to be replicated to several ranges, and a hot key on a boundary to be spread across tasks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 32


def sample_range_boundaries(sort_keys: DataFrame, num_rows: int) -> list[tuple]:
    """Estimate distinct, ascending boundaries that balance the keys across shuffle partitions.

    The sample size depends only on the number of partitions. Boundaries affect only load balance.
    """
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, num_partitions * SAMPLES_PER_RANGE / max(num_rows, 1))
    sample = sorted(map(tuple, sort_keys.sample(fraction, seed=0).collect()))
    boundaries = sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    return [
        key
        for key, next_key in zip(boundaries, [*boundaries[1:], None])
        if key != next_key
    ]


def zone(boundaries: Sequence[tuple], *key_cols: Column | str) -> Column:
    """Return ``2n`` for a key greater than ``n`` boundaries, or ``2n + 1`` if it equals the next."""

    @F.arrow_udf("long")
    def find_zones(*columns: pa.Array) -> pa.Array:
        keys = zip(*(column.to_pylist() for column in columns))
        zones = [
            bisect_left(boundaries, key) + bisect_right(boundaries, key) for key in keys
        ]
        return pa.array(zones, pa.int64())

    return find_zones(*key_cols)
