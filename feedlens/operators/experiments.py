"""Per-user experiment aggregates and transformations for testing ratio metrics.

An experiment unit is a user within a group. A user who changed groups is a separate unit in each,
with that group's events only. A unit without views has a null CTR but still counts in the totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.hashing import hash_bucket
from feedlens.functions.measures import ATTRIBUTES, ctr, view_and_like_counts
from feedlens.functions.numbers import safe_divide, round_half_even, sum_columns
from feedlens.operators import stats
from feedlens.operators.events import (
    SEGMENT_KEYS,
    unpivot_metrics,
    explode_segments,
    filter_by_period,
)
from feedlens.operators.spines import left_join_to_spine, explode_records, records_to_df
from feedlens.periods import Period

PAIR_KEYS = ["control_group", "treatment_group"]
WELCH_REPORT_COLUMNS = [
    *stats.SIDE_SIZE_COLUMNS,
    *stats.SIDE_MEAN_COLUMNS,
    "t",
    "p_value",
]
SMOOTHING_ALPHA = 5
NUM_BUCKETS = 50
LINEARIZED_DIGITS = 2


class Arms(NamedTuple):
    """The control and treatment ``exp_group`` values to compare."""

    control_group: int
    treatment_group: int

    def __repr__(self) -> str:
        return f"{self.control_group}:{self.treatment_group}"


def get_group_ids(pairs: Sequence[Arms]) -> list[int]:
    """Return the sorted, distinct group IDs in ``pairs``."""
    return sorted({group for pair in pairs for group in pair})


def create_pairs_df(spark: SparkSession, pairs: Sequence[Arms]) -> DataFrame:
    """Create a DataFrame with one row per control/treatment pair."""
    return records_to_df(spark, [dict(zip(PAIR_KEYS, pair)) for pair in pairs])


def with_sides(df: DataFrame, pairs: Sequence[Arms]) -> DataFrame:
    """Replicate each row per pair containing its ``exp_group``, adding the pair keys and ``side``."""
    sides = [
        {**dict(zip(PAIR_KEYS, pair)), "side": side, "side_group": group}
        for pair in pairs
        for side, group in zip(stats.SIDES, pair)
    ]
    exploded_df = df.select("*", explode_records(sides))
    return exploded_df.filter(F.col("exp_group") == F.col("side_group")).drop(
        "side_group"
    )


def filter_group_events(
    feed_df: DataFrame, period: Period, groups: Sequence[int]
) -> DataFrame:
    """Filter events to the given experiment groups and ``period``."""
    return filter_by_period(feed_df, period).filter(_in_groups(groups))


def _in_groups(groups: Sequence[int]) -> Column:
    # Joins infer the null check. Making it explicit keeps self-join scans identical for reuse.
    return F.isnotnull("exp_group") & F.col("exp_group").isin(sorted(groups))


def units(events_df: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Aggregate likes, views and CTR per user within each ``by`` group."""
    views, likes = view_and_like_counts()
    return events_df.groupBy(*by, "user_id").agg(likes, views).withColumn("ctr", ctr())


def pooled_ctr(digits: int | None = None) -> Column:
    """Return total likes divided by total views, as opposed to the mean of per-user CTRs."""
    return safe_divide(F.sum("likes"), F.sum("views"), digits)


def summary(
    units_df: DataFrame, by: Sequence[str], mean_cols: Sequence[str] = ("ctr",)
) -> DataFrame:
    """Compute user counts, totals, the means of ``mean_cols`` and pooled CTR per group."""
    return units_df.groupBy(*by).agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("users_with_ctr"),
        *sum_columns("likes", "views"),
        *[F.avg(name).alias(f"mean_{name}") for name in mean_cols],
        pooled_ctr().alias("pooled_ctr"),
    )


def _group_ctrs(
    units_df: DataFrame, groups: Sequence[int], digits: int | None
) -> DataFrame:
    """Compute pooled CTR per group. Safe to broadcast: at most one row per listed group."""
    filtered_df = units_df.filter(_in_groups(groups))
    return F.broadcast(
        filtered_df.groupBy("exp_group").agg(pooled_ctr(digits).alias("group_ctr"))
    )


def smooth_ctr(
    units_df: DataFrame, groups: Sequence[int], alpha: float = SMOOTHING_ALPHA
) -> DataFrame:
    """Shrink each user's CTR toward their group's pooled CTR by adding ``alpha`` pseudo-views."""
    smoothed_ctr = safe_divide(
        F.col("likes") + alpha * F.col("group_ctr"), F.col("views") + alpha
    )
    joined_df = units_df.join(_group_ctrs(units_df, groups, None), "exp_group")
    return joined_df.withColumn("smoothed_ctr", smoothed_ctr)


def linearize_likes(
    units_df: DataFrame, pairs: Sequence[Arms], digits: int | None = LINEARIZED_DIGITS
) -> DataFrame:
    """Compute ``likes - ctr_control * views`` per unit and pair (Budylin et al., WSDM 2018).

    User CTR, control CTR and the result are rounded to ``digits``. ``None`` disables rounding, in
    which case the control group's values sum to zero.
    """
    control_ctrs_df = _group_ctrs(units_df, get_group_ids(pairs), digits).toDF(
        "control_group", "ctr_control"
    )
    linearized_likes = F.col("likes") - F.col("ctr_control") * F.col("views")
    joined_df = with_sides(units_df, pairs).join(
        control_ctrs_df, "control_group", "left"
    )
    return joined_df.withColumns(
        {
            "ctr": ctr(digits),
            "linearized_likes": round_half_even(linearized_likes, digits),
        }
    )


def compare_sensitivity(linearized_df: DataFrame, pairs: Sequence[Arms]) -> DataFrame:
    """Run Welch's t-test on CTR and linearized likes for each pair and compare the p-values."""
    keys = [*PAIR_KEYS, "ctr_control"]
    values_df = unpivot_metrics(
        linearized_df, [*keys, "side"], ["ctr", "linearized_likes"]
    )
    pivot_aggs = [
        F.max(F.when(F.col("metric") == metric, F.col(column))).alias(
            f"{prefix}_{suffix}"
        )
        for metric, suffix in (("ctr", "ctr"), ("linearized_likes", "linearized"))
        for column, prefix in (("t", "t"), ("p_value", "p"))
    ]
    tests_df = stats.welch(values_df, [*keys, "metric"]).groupBy(*keys).agg(*pivot_aggs)
    all_pairs_df = left_join_to_spine(
        tests_df, create_pairs_df(linearized_df.sparkSession, pairs)
    )
    return all_pairs_df.withColumn(
        "more_sensitive", F.col("p_linearized") < F.col("p_ctr")
    )


def bucket_ctr(
    units_df: DataFrame, by: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute pooled CTR per hash bucket. A user's bucket is stable across groups and runs."""
    return units_df.groupBy(
        *by, hash_bucket("user_id", num_buckets).alias("bucket")
    ).agg(
        F.count("*").alias("users"),
        *sum_columns("likes", "views"),
        pooled_ctr().alias("bucket_ctr"),
    )


def ctr_variants(units_df: DataFrame, arms: Arms) -> DataFrame:
    """Return raw, smoothed and bucketed CTR values in long format, with ``exp_group``."""
    per_user_df = unpivot_metrics(
        smooth_ctr(units_df, arms), ["exp_group"], ["ctr", "smoothed_ctr"]
    )
    per_bucket_df = unpivot_metrics(
        bucket_ctr(units_df, ["exp_group"]), ["exp_group"], ["bucket_ctr"]
    )
    return per_user_df.unionByName(per_bucket_df)


def segment_effects(feed_df: DataFrame, period: Period, arms: Arms) -> DataFrame:
    """Run Welch's t-test on user CTR within each gender, age, OS and source segment."""
    units_df = units(
        filter_group_events(feed_df, period, arms), ["exp_group", *ATTRIBUTES]
    )
    values_df = (
        explode_segments(units_df)
        .groupBy(*SEGMENT_KEYS, "exp_group", "user_id")
        .agg(pooled_ctr().alias("value"))
    )
    return stats.welch(with_sides(values_df, [arms]), SEGMENT_KEYS).select(
        *SEGMENT_KEYS, *WELCH_REPORT_COLUMNS
    )


def check_daily_uniformity(
    feed_df: DataFrame, period: Period, groups: Sequence[int]
) -> DataFrame:
    """Run daily A/A tests on every pair of untreated groups and check p-value uniformity."""
    pairs = [Arms(*pair) for pair in combinations(sorted(groups), 2)]
    daily_units_df = units(
        filter_group_events(feed_df, period, groups), ["date", "exp_group"]
    )
    moments_df = (
        daily_units_df.withColumnRenamed("ctr", "value")
        .groupBy("date", "exp_group")
        .agg(*stats.partial_moment_aggs())
    )
    tests_df = stats.with_welch(
        stats.merge_side_moments(with_sides(moments_df, pairs), [*PAIR_KEYS, "date"])
    )
    uniformity_df = stats.check_p_value_uniformity(tests_df, PAIR_KEYS, bounded=True)
    all_pairs_df = left_join_to_spine(
        uniformity_df, create_pairs_df(feed_df.sparkSession, pairs), ["tests"]
    )
    return all_pairs_df.withColumnsRenamed(dict(zip(PAIR_KEYS, ("group_a", "group_b"))))
