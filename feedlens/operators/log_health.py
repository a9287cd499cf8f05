"""Data quality checks for the raw logs: invalid values, duplicates, late arrivals and gaps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.clock import interval, timestamp_ntz_lit, interval_to_seconds
from feedlens.functions.measures import (
    ACTIONS,
    FEED,
    MESSENGER,
    SERVICES,
    SOURCES,
    in_feed,
)
from feedlens.functions.numbers import sum_columns
from feedlens.operators.events import bucket_by_quarter_hour
from feedlens.operators.export_lines import ALL_FIELDS, FIELDS_BY_SERVICE
from feedlens.operators.spines import records_to_df
from feedlens.periods import QUARTER_HOUR, QuarterHourRange


def _is_invalid_code(name: str, valid_codes: tuple[str, ...]) -> Column:
    return F.col(name).isNull() | ~F.col(name).isin(*valid_codes)


def count_daily_quality_issues(events_df: DataFrame) -> DataFrame:
    """Count data quality issues by type per service and day. A row may have several issues."""
    loaded_at = F.col("loaded_at")
    target_cols = ["post_id", "receiver_id"]
    fields = [name for name in ALL_FIELDS if name not in target_cols]
    # Keep the grouping key narrow, as tasks hold one per event. Each log has only one target column.
    event_key = [
        in_feed().alias("in_feed"),
        F.coalesce(*target_cols).alias("target"),
        *fields,
    ]
    distinct_events_df = events_df.groupBy(*event_key).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("time") > loaded_at).alias("future_rows"),
        F.count_if(loaded_at.cast("date") > F.col("date")).alias("late_rows"),
    )
    issues = {
        "missing_target": F.isnull("target"),
        "missing_profile": F.isnull("gender") | F.isnull("age") | F.isnull("os"),
        "odd_source": _is_invalid_code("source", SOURCES),
        "odd_action": F.col("in_feed") & _is_invalid_code("action", ACTIONS),
    }
    copies = F.col("copies")
    service = F.when(F.col("in_feed"), FEED).otherwise(MESSENGER).alias("service")
    return distinct_events_df.groupBy(
        service, F.col("time").cast("date").alias("event_date")
    ).agg(
        F.sum(copies).alias("row_count"),
        F.sum(copies - 1).alias("repeated_rows"),
        *[
            F.sum(F.when(condition, copies).otherwise(0)).alias(name)
            for name, condition in issues.items()
        ],
        *sum_columns("future_rows", "late_rows"),
    )


def deduplicate_events(log_df: DataFrame, service: str = FEED) -> DataFrame:
    """Return one row per event, with its earliest ``loaded_at`` and its number of ``copies``."""
    return log_df.groupBy(
        *FIELDS_BY_SERVICE[service], F.col("time").cast("date").alias("event_date")
    ).agg(F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies"))


def late_arrivals(events_df: DataFrame, end: datetime) -> DataFrame:
    """Compare counts at bucket close with final counts for each quarter-hour before ``end``."""
    loaded_at = F.col("loaded_at")
    user_buckets_df = (
        bucket_by_quarter_hour(events_df, None, end)
        .groupBy("service", "ts", "user_id")
        .agg(
            F.count_if(loaded_at < F.col("ts") + interval(QUARTER_HOUR)).alias("seen"),
            F.count("*").alias("final"),
            F.max(loaded_at - F.col("time")).alias("delay"),
        )
    )
    return user_buckets_df.groupBy("service", "ts").agg(
        F.sum("seen").alias("rows_seen"),
        F.count_if(F.col("seen") > 0).alias("users_seen"),
        F.sum("final").alias("rows_final"),
        F.count("*").alias("users_final"),
        interval_to_seconds(F.max("delay")).alias("max_delay_seconds"),
    )


def silent_periods(events_df: DataFrame, buckets: QuarterHourRange) -> DataFrame:
    """Find each service's gaps: runs of consecutive quarter-hours with no events.

    Gaps lie between non-empty buckets. A sentinel at the end of the range captures trailing gaps.
    """
    active_buckets_df = bucket_by_quarter_hour(
        events_df, buckets.start, buckets.end
    ).select("service", "ts")
    sentinels = [
        {"service": service, "ts": timestamp_ntz_lit(buckets.end)}
        for service in SERVICES
    ]
    prev_ts = F.lag("ts").over(Window.partitionBy("service").orderBy("ts"))
    gaps_df = (
        active_buckets_df.unionByName(records_to_df(events_df.sparkSession, sentinels))
        .distinct()
        .select(
            "service",
            F.coalesce(
                prev_ts + interval(QUARTER_HOUR), timestamp_ntz_lit(buckets.start)
            ).alias("start_ts"),
            F.col("ts").alias("end_ts"),
        )
    )
    num_buckets = (
        interval_to_seconds(F.col("end_ts") - F.col("start_ts")) / QUARTER_HOUR.seconds
    )
    return gaps_df.withColumn("buckets", num_buckets.cast("long")).filter(
        F.col("buckets") > 0
    )
