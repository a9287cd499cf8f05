"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
NUM_SALT_BUCKETS = 256


def _salt(column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(NUM_SALT_BUCKETS))


def join_lookup(
    events: DataFrame, lookup: DataFrame, join_keys: list[str], lookup_row_count: int
) -> DataFrame:
    """Inner-join events to a narrow lookup table with ``lookup_row_count`` rows.

    A small table is broadcast. A large one uses a salted join: the table is replicated across all
    salt buckets, and events are salted by a hash of their timestamp.
    """
    if lookup_row_count <= MAX_BROADCAST_ROWS:
        return events.join(F.broadcast(lookup), join_keys)
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return (
        events.withColumn("salt", _salt("time"))
        .join(salted_lookup, [*join_keys, "salt"])
        .drop("salt")
    )


def with_group_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    key: str,
    member: str,
) -> DataFrame:
    """Add ``agg_func(value)`` per ``key`` as ``output_column``, like a window aggregate.

    A window sends a whole group to one task. To avoid that skew, groups are salted by a hash of
    ``member`` and only the partial aggregates are merged. ``agg_func`` must be able to re-aggregate
    its own output, as ``min`` and ``sum`` can.
    """
    salted_df = df.withColumn("salt", _salt(member))
    partial_df = salted_df.groupBy(key, "salt").agg(
        agg_func(value).alias(output_column)
    )
    merged_df = partial_df.withColumn(
        output_column, agg_func(F.col(output_column)).over(Window.partitionBy(key))
    )
    return salted_df.join(merged_df, [key, "salt"]).drop("salt")
