"""Entry points for dashboard data: KPIs and audience metrics, both exact and approximate."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.sketch_loads import update_sketches
from feedlens.operators import audience, kpis, sketches
from feedlens.operators.events import filter_by_period
from feedlens.periods import DAY, Period, QuarterHourRange
from feedlens.plans.defaults import COMPLETE_DAYS, NOW, RUN_DATE
from feedlens.plans.locations import resolve_output_dir, read_events, refresh_table
from feedlens.sources.inputs import read_feed, read_logs


def kpi_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the historical dashboard: active users and totals by day, week and month."""
    events_df = filter_by_period(read_events(spark, data_dir), Period.before(run_date))
    return refresh_table(kpis.kpi_history(events_df), output, "kpi_history")


def kpi_today(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Refresh the live dashboard: today's closed 15-minute buckets with running totals."""
    buckets = QuarterHourRange.closed(now.date(), now)
    return refresh_table(
        kpis.intraday_kpis(read_events(spark, data_dir), buckets), output, "kpi_today"
    )


def kpi_by_segment(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily feed KPIs for each combination of the dashboard's gender, OS and source filters."""
    return kpis.kpi_by_segment(
        filter_by_period(read_feed(spark, data_dir), Period.before(run_date))
    )


def top_posts_daily(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, count: int = 10
) -> DataFrame:
    """Return the most viewed posts for each complete day, with likes, reach and CTR."""
    return kpis.top_posts(
        filter_by_period(read_feed(spark, data_dir), Period.before(run_date)), count
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, *, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Compute exact app-wide active users over the trailing 1, 7 and 30 days, with stickiness."""
    return audience.rolling_active_users(read_events(spark, data_dir), period)


def audience_overlap_daily(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the audience overlap dashboard: daily users of both services and of only one."""
    return refresh_table(
        audience.daily_service_overlap(read_events(spark, data_dir)),
        output,
        "audience_overlap",
    )


def feed_only_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed users who have never sent a message, with their activity metrics."""
    return audience.feed_only_users(*read_logs(spark, data_dir))


def weekly_audience_flow(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new, retained, reactivated and churned feed users for each complete week."""
    week_start = run_date - run_date.weekday() * DAY
    return audience.weekly_growth_accounting(
        read_feed(spark, data_dir), Period.before(week_start)
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Store a sketch of each day's active users and estimate DAU, WAU and MAU from the sketches."""
    events_df = read_events(spark, data_dir)
    output = resolve_output_dir(spark, output)
    sketches_df = update_sketches(events_df, output, Period.before(run_date))
    return sketches.estimate_rolling_active_users(sketches_df)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly overlap of feed and messenger users without a user-level join."""
    return sketches.estimate_weekly_overlap(read_events(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: accounts and posts with enough events to skew the KPIs."""
    return sketches.find_heavy_hitters(*read_logs(spark, data_dir), share, error)
