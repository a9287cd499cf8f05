"""User profiles that can be merged in any order.

Each attribute is stored with its event time, so a late-arriving older event never overwrites a
newer value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.measures import ATTRIBUTES, in_feed
from feedlens.functions.numbers import sum_columns


def build_partial_profiles(events_df: DataFrame) -> DataFrame:
    """Build one partial profile per user and attribute combination from both logs.

    Aggregating strings requires a sort aggregate. This step uses only fixed-width aggregates, so
    the full log is hash-aggregated and only the result needs sorting.
    """
    partial_df = events_df.groupBy("user_id", *ATTRIBUTES).agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count_if(in_feed()).alias("feed_rows"),
        F.count_if(~in_feed()).alias("message_rows"),
    )
    last_seen = F.col("last_seen").alias("time")
    return partial_df.withColumns(
        {
            name: F.when(
                F.isnotnull(name), F.struct(last_seen, F.col(name).alias("value"))
            )
            for name in ATTRIBUTES
        }
    )


def merge_profiles(partial_df: DataFrame) -> DataFrame:
    """Merge profiles per user, keeping each attribute's latest value (the greatest on ties)."""
    return partial_df.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns("feed_rows", "message_rows"),
        *[F.max(name).alias(name) for name in ATTRIBUTES],
    )


def flatten_profiles(profiles_df: DataFrame) -> DataFrame:
    """Replace each attribute struct with its ``value`` field."""
    return profiles_df.withColumns({name: F.col(name)["value"] for name in ATTRIBUTES})
