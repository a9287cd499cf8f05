"""Entry points for the 15-minute anomaly check and the analyses used to tune it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import reporting
from feedlens.operators import anomalies, log_health
from feedlens.operators.anomalies import IQR_MULTIPLIER, WINDOW_SIZE
from feedlens.operators.events import bucket_by_quarter_hour
from feedlens.operators.forecast import seasonal_forecast
from feedlens.periods import DAY, Period, QuarterHourRange, quarter_hour_start
from feedlens.plans.defaults import LOGS_START, NOW, RUN_DATE
from feedlens.plans.locations import resolve_output_dir, read_events
from feedlens.sources.inputs import read_feed, read_messages


def _read_metric_history(
    spark: SparkSession, data_dir: str, since: date, now: datetime
) -> DataFrame:
    buckets = QuarterHourRange.closed(since, now)
    return anomalies.build_monitored_series(
        read_events(spark, data_dir), buckets, fill_gaps=True
    )


def feed_15min_metrics(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return feed users, views, likes and CTR per closed bucket since yesterday, sorted by time."""
    buckets = QuarterHourRange.since_yesterday(now)
    return anomalies.feed_buckets(read_feed(spark, data_dir), buckets).orderBy("ts")


def message_15min_metrics(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return sender and message counts per closed bucket since yesterday, sorted by time."""
    buckets = QuarterHourRange.since_yesterday(now)
    return anomalies.message_buckets(read_messages(spark, data_dir), buckets).orderBy(
        "ts"
    )


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    factor: float = IQR_MULTIPLIER,
    window: int = WINDOW_SIZE,
    fill_gaps: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Check the latest closed bucket of six metrics for anomalies and publish the alerts.

    With ``fill_gaps``, an empty bucket counts as zero, so a total outage also triggers an alert.
    """
    events_df = read_events(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return reporting.check_metrics(
        events_df, output, now, factor, window, fill_gaps=fill_gaps
    )


def iqr_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    factor: float = IQR_MULTIPLIER,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Return alert chart data: each metric since yesterday with quartiles and smoothed bands."""
    buckets = QuarterHourRange.since_yesterday(now)
    series_df = anomalies.build_monitored_series(read_events(spark, data_dir), buckets)
    return anomalies.chart_bands(series_df, factor, window)


def alert_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LOGS_START,
    now: datetime = NOW,
    factor: float = IQR_MULTIPLIER,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Return every alert the IQR rule would have raised, counting empty buckets as zero."""
    return anomalies.alerts(
        _read_metric_history(spark, data_dir, since, now), factor, window
    )


def alert_incidents(
    spark: SparkSession, data_dir: str, *, since: date = LOGS_START, now: datetime = NOW
) -> DataFrame:
    """Merge backtest alerts into incidents to show how often a response would have been needed."""
    return anomalies.merge_alerts_into_incidents(
        alert_backtest(spark, data_dir, since=since, now=now)
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LOGS_START,
    now: datetime = NOW,
    factors: Sequence[int] = (2, 3, 4, 6),
    windows: Sequence[int] = (5, 9, 17),
) -> DataFrame:
    """Count the alerts each combination of IQR multiplier and window size would have raised."""
    return anomalies.threshold_sweep(
        _read_metric_history(spark, data_dir, since, now), factors, windows
    )


def segment_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LOGS_START,
    now: datetime = NOW,
    factor: float = IQR_MULTIPLIER,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Return alerts per gender, age, OS and source segment to catch issues masked in the totals."""
    buckets = QuarterHourRange.closed(since, now)
    return anomalies.segment_alerts(read_feed(spark, data_dir), buckets, factor, window)


def same_slot_yesterday(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW, threshold: float = 0.5
) -> DataFrame:
    """Run the simple day-over-day detector: compare each bucket with the one 24 hours earlier."""
    events_df = bucket_by_quarter_hour(
        read_events(spark, data_dir), None, quarter_hour_start(now)
    )
    series_df = anomalies.to_metric_series(anomalies.bucket_counts(events_df))
    return anomalies.same_slot_yesterday(series_df, threshold)


def metric_weekly_profile(
    spark: SparkSession, data_dir: str, *, since: date = LOGS_START, now: datetime = NOW
) -> DataFrame:
    """Return baseline quartiles of the monitored metrics by weekday and time of day."""
    return anomalies.weekly_profile(_read_metric_history(spark, data_dir, since, now))


def seasonal_metric_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LOGS_START,
    run_date: date = RUN_DATE,
    days: int = 7,
) -> DataFrame:
    """Forecast active users for the last ``days`` days from earlier history and flag outliers."""
    training_period = Period(since, run_date - (days + 1) * DAY)
    return seasonal_forecast(read_events(spark, data_dir), training_period, days)


def silent_periods(
    spark: SparkSession, data_dir: str, *, since: date = LOGS_START, now: datetime = NOW
) -> DataFrame:
    """Find total outages: consecutive 15-minute buckets in which a service has no events."""
    return log_health.silent_periods(
        read_events(spark, data_dir), QuarterHourRange.closed(since, now)
    )


def late_arrival_audit(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Compare the counts available at each check with the final ones, to tune allowed lateness."""
    return log_health.late_arrivals(
        read_events(spark, data_dir), quarter_hour_start(now)
    )
