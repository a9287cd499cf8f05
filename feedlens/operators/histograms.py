"""Bin counts for histogram charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.numbers import safe_divide, sum_columns
from feedlens.operators.ranks import quantile, with_running_totals
from feedlens.session import materialize


def _auto_bin_count() -> Column:
    """Compute the number of bins from the smaller of the Sturges and Freedman-Diaconis widths."""
    n = F.sum("count")
    span = F.max("value") - F.min("value")
    iqr = quantile("value", "count", 0.75) - quantile("value", "count", 0.25)
    bin_width = F.least(span / (F.log2(n) + 1), F.when(iqr > 0, 2 * iqr / F.cbrt(n)))
    return F.ceil(safe_divide(span, bin_width))


def _compute_bin_specs(
    counts_df: DataFrame, by: Sequence[str], bins: int | None
) -> DataFrame:
    """Compute the ``low`` edge, ``span`` and number of ``bins`` for each histogram."""
    if bins is None:
        pooled_df = counts_df.groupBy(*by, "value").agg(*sum_columns("count"))
        counts_df = with_running_totals(pooled_df, by, "value", ["count"])
    span = F.max("value") - F.min("value")
    num_bins = _auto_bin_count() if bins is None else F.lit(bins)
    return counts_df.groupBy(*by).agg(
        F.min("value").alias("low"),
        span.alias("span"),
        F.when(span > 0, num_bins).otherwise(1).alias("bins"),
    )


def histogram(
    df: DataFrame,
    by: Sequence[str],
    series_cols: Sequence[str] = (),
    bins: int | None = None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Count non-null ``value`` rows in equal-width bins; the last bin includes its upper edge.

    Each ``by`` group has its own bin edges, shared by all of its series. The ``by`` columns must
    not be null. If ``bins`` is omitted, the number of bins is derived from exact quartiles. A group
    whose values are all equal has a single bin. Groups must come from a fixed list, such as the
    metrics or the compared pairs, because one row per group is broadcast.
    """
    keys = [*by, *series_cols]
    counts_df = materialize(
        df.filter(F.col("value").isNotNull()).groupBy(*keys, "value").count()
    )
    low = F.col("low")
    span = F.col("span")
    num_bins = F.col("bins")
    bin_index = F.least(
        F.floor(safe_divide((F.col("value") - low) * num_bins, span)), num_bins - 1
    )
    spec_cols = [*keys, "low", "span", "bins"]
    binned_df = counts_df.join(
        F.broadcast(_compute_bin_specs(counts_df, by, bins)), list(by)
    )
    binned_df = binned_df.select(*spec_cols, bin_index.alias("bin"), "count")
    if keep_empty:
        all_bins = F.explode(F.sequence(F.lit(0), num_bins - 1)).alias("bin")
        empty_bins_df = (
            binned_df.select(*spec_cols)
            .distinct()
            .select("*", all_bins, F.lit(0).alias("count"))
        )
        binned_df = binned_df.unionByName(empty_bins_df)
    return (
        binned_df.groupBy(*spec_cols, "bin")
        .agg(*sum_columns("count"))
        .select(
            *keys,
            F.col("bin").cast("int"),
            (low + F.col("bin") * span / num_bins).alias("bin_low"),
            (low + (F.col("bin") + 1) * span / num_bins).alias("bin_high"),
            "count",
        )
    )
