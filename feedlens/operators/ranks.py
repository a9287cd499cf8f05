"""Exact ranks and quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlens.functions.numbers import sum_columns
from feedlens.session import materialize


def _sum_preceding(count_col: str, ordered_window: WindowSpec) -> Column:
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count_col).over(preceding_window), F.lit(0))


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add ``<count>_before`` (the sum over preceding rows) and ``<count>_total`` within each group.

    ``order_col`` must be unique within a group, so aggregate to counts per value first. The data is
    range-partitioned, and each partition is summed separately and offset by the group's total in
    preceding partitions. Partition boundaries are sampled and affect only load balancing.

    Set ``bounded`` when group size does not grow with the data (days, buckets, replicates) to use
    a single window instead.
    """
    if bounded:
        group_window = Window.partitionBy(*by)
        return df.select(
            "*",
            *[
                _sum_preceding(name, group_window.orderBy(order_col)).alias(
                    f"{name}_before"
                )
                for name in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )

    partitioned_df = df.repartitionByRange(*by, order_col).withColumn(
        "range_number", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    # A struct join key is null-safe in its fields, unlike a join on separate columns.
    range_key = F.struct(*by, "range_number").alias("range_key")
    range_sums_df = partitioned_df.groupBy(*by, "range_number").agg(
        *sum_columns(*count_cols)
    )
    offsets_df = with_running_totals(
        range_sums_df, by, "range_number", count_cols, bounded=True
    ).select(
        range_key,
        *[f"{name}_{suffix}" for name in count_cols for suffix in ("before", "total")],
    )
    range_window = Window.partitionBy("range_key").orderBy(order_col)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + _sum_preceding(name, range_window)
        for name in count_cols
    }
    joined_df = partitioned_df.select(*df.columns, range_key).join(
        offsets_df, "range_key"
    )
    return joined_df.withColumns(running_totals).drop("range_key")


def quantile(value_col: str, count_col: str, probability: float) -> Column:
    """Compute a quantile from ``with_running_totals`` rows, interpolated at ``(n-1)*probability``."""
    start_rank = F.col(f"{count_col}_before")
    total_count = F.col(f"{count_col}_total")
    position = (total_count - 1) * probability

    def value_at(rank: Column) -> Column:
        return F.max(F.when(start_rank <= rank, F.col(value_col)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
