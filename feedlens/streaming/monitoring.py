"""Streaming quarter-hour metrics and alerts.

A bucket accepts late rows for ``ALLOWED_LATENESS`` and is then finalized. Spark keeps state only
for open buckets: one row per active user in each.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedlens.functions.clock import (
    timestamp_to_ntz,
    interval,
    timestamp_ntz_lit,
    floor_to_quarter_hour,
    ntz_to_timestamp,
)
from feedlens.functions.measures import (
    CTR_DIGITS,
    ctr,
    in_feed,
    messages_sent,
    view_and_like_counts,
)
from feedlens.functions.numbers import sum_columns
from feedlens.jobs.reporting import ALERT
from feedlens.operators import anomalies, reports
from feedlens.operators.spines import expand_by_service
from feedlens.periods import QUARTER_HOUR, start_of_day
from feedlens.session import materialize, run_concurrently
from feedlens.sources.outbox import Outbox
from feedlens.sources.tables import AppendOnlyTable, collect_partition_values
from feedlens.streaming.landing import LandingZone, for_each_batch

ALLOWED_LATENESS = timedelta(minutes=15)
CHART_LOOKBACK = timedelta(hours=6)
BUCKET_SCHEMA = {
    "service": "string",
    "ts": "timestamp_ntz",
    **dict.fromkeys(anomalies.COUNT_COLUMNS, "bigint"),
    "month": "date",
}
METRIC_SCHEMA = {
    "service": "string",
    "ts": "timestamp_ntz",
    **dict.fromkeys(["users", "views", "likes"], "bigint"),
    "ctr": "double",
    "sent_messages": "bigint",
    "month": "date",
}
ALERT_SCHEMA = {
    **dict.fromkeys(anomalies.SERIES_KEYS, "string"),
    "ts": "timestamp_ntz",
    **dict.fromkeys(["value", "bottom", "top", "deviation"], "double"),
    "month": "date",
}


def _truncate_to_month(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def aggregate_closed_buckets(
    landing: LandingZone, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return a stream with one row per service and closed quarter-hour, including empty buckets.

    A row counts only if it was loaded between its bucket's start and close. Only the landing
    zone's heartbeats close buckets, so neither device clock skew nor one log running ahead of the
    other can cause valid rows to be dropped as late.
    """
    if landing.max_files:
        raise ValueError(
            "A limit on files per batch would let the clock overtake the logs"
        )
    ts, loaded_at = F.col("ts"), F.col("loaded_at")
    on_time_df = (
        landing.events()
        .withColumn("ts", floor_to_quarter_hour())
        .filter(
            (loaded_at >= ts)
            & (loaded_at < ts + interval(QUARTER_HOUR + allowed_lateness))
        )
    )
    # Heartbeats have no user and do not affect the counts, but they give every bucket a row.
    heartbeats_df = expand_by_service(landing.clock())

    def with_watermark(df: DataFrame) -> DataFrame:
        delay = f"{allowed_lateness.total_seconds():.0f} seconds"
        return df.withColumn("instant", ntz_to_timestamp(ts)).withWatermark(
            "instant", delay
        )

    # Spark uses the minimum watermark. Both inputs include heartbeats, so those determine it.
    events_df = with_watermark(
        on_time_df.unionByName(heartbeats_df, allowMissingColumns=True)
    )
    events_df = events_df.unionByName(
        with_watermark(heartbeats_df), allowMissingColumns=True
    )
    # Streaming does not support exact distinct counts, so group by user first and then count.
    per_user_df = events_df.groupBy(
        F.window("instant", "15 minutes"), "service", "user_id"
    ).agg(*view_and_like_counts(), messages_sent().alias("sent_messages"))
    windowed_df = per_user_df.groupBy("window", "service").agg(
        F.count("user_id").alias("users"),
        *sum_columns("views", "likes", "sent_messages"),
    )
    buckets_df = windowed_df.withColumn("ts", timestamp_to_ntz(F.col("window.start")))
    return buckets_df.withColumn("month", _truncate_to_month(ts)).select(*BUCKET_SCHEMA)


def _metric_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{output}/quarter_hours", METRIC_SCHEMA, "month")


def keep_quarter_hours(landing: LandingZone, output: str) -> DataStreamWriter:
    """Append each non-empty quarter-hour to the metrics table exactly once, after it closes."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = batch_df.filter(F.col("users") > 0).withColumns(
            {
                "views": F.when(in_feed(), F.col("views")),
                "likes": F.when(in_feed(), F.col("likes")),
                "ctr": ctr(CTR_DIGITS),
                "sent_messages": F.when(~in_feed(), F.col("sent_messages")),
            }
        )
        _metric_table(batch_df.sparkSession, output).append(metrics_df, batch_id)

    return for_each_batch(
        aggregate_closed_buckets(landing), output, "quarter_hours", write_batch
    )


def read_quarter_hour_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics for closed buckets. Metrics that do not apply to a service are null."""
    return _metric_table(spark, output).read().drop("month")


def _alert_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{output}/alerts", ALERT_SCHEMA, "month")


def keep_alerts(
    landing: LandingZone,
    output: str,
    since: date,
    factor: float = anomalies.IQR_MULTIPLIER,
    window: int = anomalies.WINDOW_SIZE,
) -> DataStreamWriter:
    """Check each bucket from ``since`` onward for anomalies once, on close, and publish alerts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, ts = batch_df.sparkSession, F.col("ts")
        history_table = AppendOnlyTable(
            spark, f"{output}/streams/alerts/history", BUCKET_SCHEMA, "month"
        )
        lookback = interval(
            CHART_LOOKBACK + anomalies.required_lookback(window) * QUARTER_HOUR
        )
        closed_df = materialize(
            batch_df.filter(ts >= timestamp_ntz_lit(start_of_day(since)))
        )
        month_range = F.sequence(
            _truncate_to_month(ts - lookback), "month", F.expr("INTERVAL 1 MONTH")
        )
        months = collect_partition_values(
            closed_df.select(F.explode(month_range).alias("month")), "month"
        )
        if not months:
            return
        series_df = anomalies.to_metric_series(
            history_table.read(months, without=batch_id).unionByName(closed_df)
        )
        alerts_df = materialize(
            anomalies.alerts(series_df, factor, window)
            .join(closed_df, ["service", "ts"], "left_semi")
            .withColumn("month", _truncate_to_month(ts))
        )
        bands_df = anomalies.detect_anomalies(series_df, factor=factor, window=window)
        charts_df = reports.build_alert_chart_data(alerts_df, bands_df, CHART_LOOKBACK)
        writes = [
            lambda: history_table.append(closed_df, batch_id),
            lambda: _alert_table(spark, output).append(alerts_df, batch_id),
            lambda: Outbox(spark, output).publish(
                ALERT, reports.build_alert_messages(alerts_df), charts_df
            ),
        ]
        run_concurrently(spark, writes)

    return for_each_batch(
        aggregate_closed_buckets(landing), output, "alerts", process_batch
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts raised by the streaming monitor."""
    return _alert_table(spark, output).read().drop("month")
