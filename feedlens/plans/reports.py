"""Daily morning reports and their underlying metrics."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs import reporting
from feedlens.operators import kpis
from feedlens.operators.events import filter_by_period
from feedlens.periods import Period, utc_now
from feedlens.plans.defaults import COMPLETE_DAYS, RUN_DATE
from feedlens.plans.locations import resolve_output_dir
from feedlens.sources.inputs import read_feed, read_logs, read_messages
from feedlens.sources.outbox import Outbox


def feed_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish yesterday's DAU, views, likes and CTR, with the last seven days as chart data."""
    feed = read_feed(spark, data_dir)
    return reporting.publish_feed_report(
        feed, resolve_output_dir(spark, output), run_date
    )


def app_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the latest active user counts and day-over-day KPI changes for both services."""
    feed, messages = read_logs(spark, data_dir)
    return reporting.publish_app_report(
        feed, messages, resolve_output_dir(spark, output), run_date
    )


def report_outbox_catchup(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = COMPLETE_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Backfill missing daily feed reports into the outbox, each exactly once."""
    feed = read_feed(spark, data_dir)
    published = reporting.backfill_feed_reports(
        feed, resolve_output_dir(spark, output), period
    )
    fields = F.col("fields")
    return published.select(
        "date",
        *[
            fields[name].alias(f"{name}_text")
            for name in ("date", *reporting.FEED_REPORT_METRICS)
        ],
        fields["ctr"].try_cast("double").alias("ctr"),
        "message",
    )


def outbox_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    output: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish both morning reports, then deliver every pending report and alert with its chart.

    ``now`` defaults to the current UTC time and ``destination`` to ``<output>/delivered``. The
    result has one row per delivered report and chart point.
    """
    output = resolve_output_dir(spark, output)
    reporting.publish_morning_reports(
        *read_logs(spark, data_dir), output, now or utc_now()
    )
    delivered = Outbox(spark, output).deliver(destination or f"{output}/delivered")
    return reporting.explode_chart_points(delivered)


def app_feed_daily(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily feed KPIs with organic and paid DAU over the report lookback, newest first."""
    feed = filter_by_period(read_feed(spark, data_dir), Period.month_lookback(run_date))
    return kpis.app_feed_daily(feed).orderBy(F.desc("date"))


def app_message_daily(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily sender and message counts, including organic and paid senders, newest first."""
    messages = filter_by_period(
        read_messages(spark, data_dir), Period.month_lookback(run_date)
    )
    return kpis.app_message_daily(messages).orderBy(F.desc("date"))


def report_chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = reporting.CHART_DAYS,
) -> DataFrame:
    """Return the app report's chart series for each service's most recent days, in long format."""
    logs = [
        filter_by_period(log, Period.month_lookback(run_date))
        for log in read_logs(spark, data_dir)
    ]
    return kpis.get_latest_records(kpis.daily_series(*logs, kpis.DAU_BY_SOURCE), days)


def kpi_day_over_day(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return both services' KPIs and day-over-day changes for every day before ``run_date``."""
    logs = [
        filter_by_period(log, Period.before(run_date))
        for log in read_logs(spark, data_dir)
    ]
    return kpis.day_over_day(kpis.daily_series(*logs, ["dau"]))
