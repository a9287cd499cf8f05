"""Approximate aggregations using bounded-size sketches.

Distinct user counts use theta sketches, which keep the smallest hashes of the user ids. A theta
sketch depends only on the set of users, so duplicates and row order do not affect an estimate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.measures import in_feed, label
from feedlens.operators.audience import TRAILING_DAYS

# 2**14 hashes: at most 128 KiB, exact up to that many users, a standard error of 0.8% beyond.
SKETCH_LG_NOM_ENTRIES = 14
# Per-task sketches are first merged into this many buckets to avoid a single-task bottleneck.
NUM_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_BUCKETS)).alias("lane")


def _build_audience_sketches(
    events: DataFrame, keys: dict[str, Column], audiences: dict[str, Column]
) -> DataFrame:
    partial_sketches = events.groupBy(
        *[key.alias(name) for name, key in keys.items()], _merge_bucket()
    ).agg(
        *[
            F.theta_sketch_agg(user_id, SKETCH_LG_NOM_ENTRIES).alias(name)
            for name, user_id in audiences.items()
        ]
    )
    return partial_sketches.groupBy(*keys).agg(
        *[
            F.theta_union_agg(name, SKETCH_LG_NOM_ENTRIES).alias(name)
            for name in audiences
        ]
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one theta ``sketch`` of active users per service, source and date."""
    keys = {
        "service": F.col("service"),
        "source": label("source"),
        "date": F.col("date"),
    }
    return _build_audience_sketches(events, keys, {"sketch": F.col("user_id")})


def estimate_rolling_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU using only the output of ``build_daily_sketches``."""
    date_window = Window.partitionBy("service", "source").orderBy(F.unix_date("date"))
    sketch_union = F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)
    estimates = [
        F.theta_sketch_estimate(
            sketch_union.over(date_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in TRAILING_DAYS.items()
    ]
    return daily_sketches.select("service", "source", "date", *estimates)


def estimate_weekly_overlap(events: DataFrame) -> DataFrame:
    """Estimate weekly active users of each service, of both services and of the feed only."""
    user_id = F.col("user_id")
    weekly_sketches = _build_audience_sketches(
        events,
        {"week_start": F.trunc("date", "week")},
        {"feed": F.when(in_feed(), user_id), "messenger": F.when(~in_feed(), user_id)},
    )
    segments = {
        "feed_users": F.col("feed"),
        "messenger_users": F.col("messenger"),
        "both_users": F.theta_intersection("feed", "messenger"),
        "feed_only": F.theta_difference("feed", "messenger"),
    }
    return weekly_sketches.select(
        "week_start",
        *[
            F.theta_sketch_estimate(sketch).alias(name)
            for name, sketch in segments.items()
        ],
    )


def estimate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of ``value`` per group, with relative rank error up to ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", probabilities, math.ceil(1 / rank_error))
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), estimates).alias(
        "estimates"
    )
    group_estimates = df.filter(F.isnotnull("value")).groupBy(*by).agg(percentile_map)
    return group_estimates.select(
        *by, F.explode("estimates").alias("percentile", "estimate")
    )


def find_heavy_hitters(
    feed: DataFrame,
    messages: DataFrame,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find users, posts, senders and receivers with at least ``min_share`` of their log's rows.

    There are no false negatives, nothing below ``min_share - max_error`` is returned, and counts
    are accurate to within ``max_error`` times the total row count. Runs in a single pass and
    shuffles only frequent-items sketches.
    """

    def unpivot_entity_ids(events: DataFrame, **columns_by_kind: str) -> DataFrame:
        ids_df = events.select(
            *[F.col(column).alias(kind) for kind, column in columns_by_kind.items()]
        )
        return ids_df.unpivot([], list(columns_by_kind), "kind", "entity_id").filter(
            F.isnotnull("entity_id")
        )

    entity_ids = unpivot_entity_ids(
        feed, feed_user="user_id", post="post_id"
    ).unionByName(
        unpivot_entity_ids(messages, sender="user_id", receiver="receiver_id")
    )
    # A sketch that tracks m items overcounts by less than 3.5/m of the rows.
    margin = max_error / 2
    max_items_tracked = F.lit(math.ceil(3.5 / margin))
    top_k = F.lit(math.ceil(1 / (min_share - max_error)))
    partial_sketches = entity_ids.groupBy("kind", _merge_bucket()).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("entity_id"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("total"),
    )
    merged_sketches = partial_sketches.groupBy("kind").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        merged_sketches.select(
            "kind", "total", frequent_items.alias("entity_id", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= (min_share - margin) * F.col("total"))
        .drop("total")
    )
