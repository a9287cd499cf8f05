"""Jobs for the morning reports and the 15-minute anomaly check.

Each job publishes its message and chart data to the outbox. Publishing is idempotent.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.clock import timestamp_ntz_lit
from feedlens.functions.measures import CTR_DIGITS, FEED, MESSENGER, ctr
from feedlens.operators import anomalies, kpis, reports
from feedlens.operators.events import unpivot_metrics, filter_by_period, filter_by_dates
from feedlens.operators.spines import left_join_to_spine, build_date_spine
from feedlens.periods import DAY, Period, QuarterHourRange
from feedlens.session import materialize
from feedlens.sources.outbox import Outbox
from feedlens.sources.tables import collect_partition_values

FEED_REPORT = "feed_report"
APP_REPORT = "app_report"
ALERT = "alert"
CHART_DAYS = 7
FEED_REPORT_METRICS = ["dau", "views", "likes"]


def _publish_feed_reports(
    feed: DataFrame, output: str, days: Collection[date]
) -> tuple[DataFrame, DataFrame]:
    """Publish the feed reports for ``days`` and return their messages and trend data."""
    spark = feed.sparkSession
    chart_dates = {day - offset * DAY for day in days for offset in range(CHART_DAYS)}
    spine = build_date_spine(spark, Period(min(chart_dates), max(chart_dates)))
    daily = materialize(
        left_join_to_spine(
            kpis.feed_daily(filter_by_dates(feed, chart_dates)),
            spine,
            FEED_REPORT_METRICS,
        )
    )
    trend = daily.filter(F.col("dau") > 0).withColumn("ctr", ctr(CTR_DIGITS))
    headlines = reports.build_feed_messages(filter_by_dates(daily, days))
    charts = reports.build_feed_chart_data(
        unpivot_metrics(trend, ["date"], [*FEED_REPORT_METRICS, "ctr"]), CHART_DAYS
    )
    Outbox(spark, output).publish(
        FEED_REPORT, headlines, charts.filter(F.col("period").isin(*days))
    )
    return headlines, trend


def publish_feed_report(feed: DataFrame, output: str, run_date: date) -> DataFrame:
    """Publish yesterday's feed metrics and the 7-day trend; return both as report sections."""
    headline, trend = _publish_feed_reports(feed, output, [run_date - DAY])
    headline_section = headline.select(
        F.lit("headline").alias("section"), *trend.columns, "message"
    )
    return headline_section.union(trend.select(F.lit("trend"), "*", F.lit(None)))


def backfill_feed_reports(feed: DataFrame, output: str, period: Period) -> DataFrame:
    """Publish any missing daily feed reports in ``period`` and return all its feed reports."""
    outbox = Outbox(feed.sparkSession, output)

    def read_published_reports() -> DataFrame:
        return filter_by_period(
            outbox.read(FEED_REPORT).withColumn("date", F.to_date("period")), period
        )

    missing_days = set(period.days) - set(
        collect_partition_values(read_published_reports(), "date")
    )
    if missing_days:
        _publish_feed_reports(feed, output, missing_days)
    return read_published_reports()


def _get_latest_series(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Return metrics for each service's latest ``CHART_DAYS`` dates with events in ``period``.

    These are almost always the last days of the period, so earlier dates are read only if a service
    has no events on one of those days.
    """

    def build_series(date_range: Period) -> DataFrame:
        dau_metrics = ["dau", *kpis.DAU_BY_SOURCE]
        return kpis.daily_series(
            filter_by_period(feed, date_range),
            filter_by_period(messages, date_range),
            dau_metrics,
        )

    cutoff_date = period.last - CHART_DAYS * DAY
    recent = materialize(build_series(Period(cutoff_date + DAY, period.last)))
    if (
        recent.filter(F.col("metric") == "dau").count()
        == len((FEED, MESSENGER)) * CHART_DAYS
    ):
        return recent
    return materialize(
        kpis.get_latest_records(
            recent.union(build_series(Period(period.first, cutoff_date))), CHART_DAYS
        )
    )


def publish_app_report(
    feed: DataFrame, messages: DataFrame, output: str, run_date: date
) -> DataFrame:
    """Publish DAU for both services and each metric's latest change; return those changes."""
    period = Period.month_lookback(run_date)
    recent = _get_latest_series(feed, messages, period)
    headline_metrics = recent.filter(~F.col("metric").isin(kpis.DAU_BY_SOURCE))
    changes = kpis.get_latest_records(kpis.day_over_day(headline_metrics), 1)

    chart = recent.filter(F.col("metric") != "dau").withColumnRenamed("date", "ts")
    message = reports.build_app_message(changes, period.last)
    outbox = Outbox(feed.sparkSession, output)
    outbox.publish(
        APP_REPORT, message, reports.with_app_report_keys(chart, period.last)
    )
    return changes


def publish_morning_reports(
    feed: DataFrame, messages: DataFrame, output: str, now: datetime
) -> None:
    """Publish the feed and app reports using only rows loaded before ``now``."""
    feed, messages = (
        log.filter(F.col("loaded_at") < timestamp_ntz_lit(now))
        for log in (feed, messages)
    )
    publish_feed_report(feed, output, now.date())
    publish_app_report(feed, messages, output, now.date())


def explode_chart_points(delivered: DataFrame) -> DataFrame:
    """Explode delivered reports into one row per chart point, excluding alerts."""
    return (
        delivered.filter(F.col("kind") != ALERT)
        .select(F.col("kind").alias("report"), F.inline("points"), "message")
        .withColumn("date", F.col("ts").cast("date"))
        .select("report", "service", "date", "month", "metric", "value", "message")
    )


def check_metrics(
    events: DataFrame,
    output: str,
    now: datetime,
    iqr_multiplier: float = anomalies.IQR_MULTIPLIER,
    window_size: int = anomalies.WINDOW_SIZE,
    *,
    fill_gaps: bool = False,
) -> DataFrame:
    """Check each metric's latest closed bucket for anomalies, publish alerts and return all results."""
    buckets = QuarterHourRange.since_yesterday(now)
    series = materialize(
        anomalies.build_monitored_series(events, buckets, fill_gaps=fill_gaps)
    )
    scored = anomalies.detect_anomalies(
        series, factor=iqr_multiplier, window=window_size
    )
    results = materialize(
        kpis.get_latest_records(scored, 1, "ts").select(
            *anomalies.VERDICT_COLUMNS, "alert"
        )
    )
    alerts = results.filter("alert")

    bands = anomalies.chart_bands(series, iqr_multiplier, window_size)
    charts = reports.build_alert_chart_data(alerts, bands, buckets.end - buckets.start)
    Outbox(events.sparkSession, output).publish(
        ALERT, reports.build_alert_messages(alerts), charts
    )
    return results
