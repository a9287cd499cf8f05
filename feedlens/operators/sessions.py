"""Sessionize user activity across both services using an inactivity timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.clock import interval
from feedlens.functions.measures import SOURCES, messages_sent, view_and_like_counts
from feedlens.functions.numbers import safe_divide, sum_columns

COUNT_COLUMNS = ["events", "views", "likes", "messages_sent"]


def sessions(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return one row per session. A new session starts after more than ``timeout`` of inactivity.

    ``source`` is the session's earliest non-null source, with ties broken by the smallest value.

    A tumbling window of length ``timeout`` cannot contain two sessions of one user. Events are
    therefore pre-aggregated into such time buckets on the map side, so the window functions
    process buckets rather than raw events, even for the most active users.
    """
    time_bucket = F.window("time", f"{timeout.total_seconds():.0f} seconds")
    buckets = events.groupBy("user_id", time_bucket["start"], "source").agg(
        F.min("time").alias("start_ts"),
        F.max("time").alias("end_ts"),
        F.count("*").alias("events"),
        *view_and_like_counts(),
        messages_sent().alias("messages_sent"),
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    previous_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timestamped_source = F.when(F.isnotnull("source"), F.struct("start_ts", "source"))
    return (
        buckets.withColumn(
            "returned", F.col("start_ts") - previous_end_ts > interval(timeout)
        )
        .withColumn("session", F.count_if("returned").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min(timestamped_source)["source"].alias("source"),
            *sum_columns(*COUNT_COLUMNS),
        )
        .drop("session")
    )


def summarize_by_source(sessions_df: DataFrame) -> DataFrame:
    """Summarize session frequency and mean duration for paid and organic traffic."""
    duration_seconds = (
        (F.col("end_ts") - F.col("start_ts")).cast("decimal(24,6)").cast("double")
    )
    return (
        sessions_df.filter(F.col("source").isin(*SOURCES))
        .groupBy("source")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("sessions"),
            F.avg(duration_seconds).alias("mean_seconds"),
        )
        .withColumn("sessions_per_user", safe_divide("sessions", "users"))
    )
