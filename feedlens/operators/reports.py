"""Build message text and chart data for reports and alerts as outbox rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.clock import interval, time_of_day
from feedlens.functions.measures import FEED, MESSENGER, SERVICES, ctr
from feedlens.functions.text import (
    MISSING,
    format_decimal,
    message_columns,
    format_number,
    format_percent,
)
from feedlens.operators.kpis import FEED_METRICS, MESSENGER_METRICS
from feedlens.periods import QUARTER_HOUR

HEADLINE_CTR_DIGITS = 2

FEED_REPORT_TEMPLATE = """\
Feed report for {date}
DAU: {dau}
Views: {views}
Likes: {likes}
CTR: {ctr}"""

APP_REPORT_TEMPLATE = """\
App report

Active users
- feed, {feed_date}: {feed_dau}
- messenger, {messenger_date}: {messenger_dau}

Change on the previous day
- views: {views}
- likes: {likes}
- posts: {posts}
- CTR: {ctr}
- sent messages: {messages_sent}"""

ALERT_TEMPLATE = """\
Alert: {metric} at {time}
Value: {value}
Deviation from the previous quarter-hour: {deviation}"""


def build_feed_messages(daily_metrics: DataFrame) -> DataFrame:
    """Add CTR and a report message to each row of daily feed metrics, with its date as period."""
    fields = {
        "date": F.col("date").cast("string"),
        **{name: format_number(F.col(name)) for name in ("dau", "views", "likes")},
        "ctr": format_decimal(F.col("ctr"), HEADLINE_CTR_DIGITS),
    }
    return daily_metrics.withColumn("ctr", ctr(HEADLINE_CTR_DIGITS)).select(
        "*",
        F.col("date").alias("period"),
        F.lit(FEED).alias("subject"),
        *message_columns(FEED_REPORT_TEMPLATE, fields),
    )


def build_app_message(latest_changes: DataFrame, report_date: date) -> DataFrame:
    """Build the app message for ``report_date`` from each metric's latest day-over-day change."""

    def get_metric_field(service: str, metric: str, column: str) -> Column:
        is_match = (F.col("service") == service) & (F.col("metric") == metric)
        return F.max(F.when(is_match, F.col(column)))

    fields = {}
    for service in SERVICES:
        latest_date = get_metric_field(service, "dau", "date").cast("string")
        fields[f"{service}_date"] = F.coalesce(latest_date, F.lit(MISSING))
        fields[f"{service}_dau"] = format_number(
            get_metric_field(service, "dau", "value")
        )
    for service, metrics in ((FEED, FEED_METRICS), (MESSENGER, MESSENGER_METRICS)):
        for metric in metrics:
            fields[metric] = format_percent(
                get_metric_field(service, metric, "change_pct"), 2, signed=True
            )
    return with_app_report_keys(
        latest_changes.agg(*message_columns(APP_REPORT_TEMPLATE, fields)), report_date
    )


def with_app_report_keys(df: DataFrame, report_date: date) -> DataFrame:
    """Add the ``period`` and ``subject`` columns of the app report for ``report_date``."""
    return df.withColumns({"period": F.lit(report_date), "subject": F.lit("app")})


def build_feed_chart_data(series: DataFrame, chart_days: int) -> DataFrame:
    """Replicate each daily point for the ``chart_days`` feed reports whose charts include it."""
    periods = F.explode(
        F.array(*[F.date_add("date", n) for n in range(chart_days)])
    ).alias("period")
    chart_columns = {
        "subject": F.lit(FEED),
        "service": F.lit(FEED),
        "ts": F.col("date"),
    }
    return series.select("*", periods).withColumns(chart_columns)


def _alert_subject() -> Column:
    return F.concat_ws(" ", "service", "metric").alias("subject")


def build_alert_chart_data(
    alerts: DataFrame, bands: DataFrame, lookback: timedelta
) -> DataFrame:
    """Join each alert to its metric's ``bands`` for the ``lookback`` ending at its time bucket."""
    bucket_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(lookback // QUARTER_HOUR))
    ).alias("back")
    return (
        alerts.select(
            "service",
            "metric",
            F.col("ts").alias("period"),
            _alert_subject(),
            bucket_offsets,
        )
        .withColumn("ts", F.col("period") - interval(QUARTER_HOUR) * F.col("back"))
        .join(bands, ["service", "metric", "ts"])
    )


def build_alert_messages(alerts: DataFrame) -> DataFrame:
    """Build one message per alert, with the time bucket as period and the metric as subject."""
    subject = _alert_subject()
    fields = {
        "metric": subject,
        "time": F.concat_ws(" ", F.col("ts").cast("date"), time_of_day("ts")),
        "value": format_number(F.col("value")),
        "deviation": format_percent(F.col("deviation") * 100, 1),
    }
    return alerts.select(
        F.col("ts").alias("period"), subject, *message_columns(ALERT_TEMPLATE, fields)
    )
