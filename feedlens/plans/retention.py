"""Entry points for cohort retention, user acquisition and audience drop analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import studies
from feedlens.operators import audience_drop, retention
from feedlens.periods import DAY, Period
from feedlens.plans.defaults import COHORT_DAYS, DROP_DAY, RUN_DATE
from feedlens.plans.locations import resolve_output_dir, read_events
from feedlens.sources.inputs import read_feed


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
) -> DataFrame:
    """Compute daily retention and churn of recent paid and organic cohorts through ``run_date``."""
    return retention.cohort_cells(
        read_feed(spark, data_dir), Period.lookback(run_date, lookback)
    )


def retention_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
) -> DataFrame:
    """Build the retention heat map: one row per cohort and one column per day since its start."""
    cohorts_df = cohort_retention(spark, data_dir, run_date=run_date, lookback=lookback)
    return retention.retention_matrix(cohorts_df, lookback)


def churn_daily_max(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
) -> DataFrame:
    """Compute the maximum cohort churn rate per calendar day and source (paid or organic)."""
    cohorts_df = cohort_retention(spark, data_dir, run_date=run_date, lookback=lookback)
    return retention.compute_daily_max_churn(cohorts_df)


def retention_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
) -> DataFrame:
    """Compute a 50-bin histogram of cohort retention rates for each source."""
    cohorts_df = cohort_retention(spark, data_dir, run_date=run_date, lookback=lookback)
    return retention.compute_retention_histogram(cohorts_df)


def retention_source_study(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write the paid and organic cohorts and test whether their retention differs."""
    feed_df = read_feed(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return studies.retention_study(feed_df, output, Period.lookback(run_date, lookback))


def retention_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
) -> DataFrame:
    """Compare paid and organic retention by day offset, tested at user rather than cohort level."""
    return retention.compute_source_curves(
        read_feed(spark, data_dir), Period.before(run_date, lookback)
    )


def retention_weekday_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
) -> DataFrame:
    """Compute new users and next-day retention by weekday, for cohorts with a complete next day."""
    cohort_period = Period(run_date - lookback * DAY, run_date - 2 * DAY)
    return retention.compute_weekday_profile(read_feed(spark, data_dir), cohort_period)


def new_users_daily(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count daily new and returning users by source to show acquisition spikes."""
    return retention.new_users_daily(read_feed(spark, data_dir), Period(last=run_date))


def campaign_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
) -> DataFrame:
    """Identify the ad campaign cohort and compare its retention with the other paid cohorts."""
    return retention.compare_campaign_retention(
        read_feed(spark, data_dir), Period.before(run_date, lookback)
    )


def audience_drop_segments(
    spark: SparkSession, data_dir: str, *, drop_day: date = DROP_DAY
) -> DataFrame:
    """Rank feed segments by users lost on ``drop_day`` relative to the previous week."""
    return audience_drop.rank_segment_losses(read_feed(spark, data_dir), drop_day)


def audience_drop_users(
    spark: SparkSession, data_dir: str, *, drop_day: date = DROP_DAY
) -> DataFrame:
    """Find recent users inactive app-wide on ``drop_day``, with attributes and return times."""
    return audience_drop.find_missing_users(read_events(spark, data_dir), drop_day)


def audience_drop_drilldown(
    spark: SparkSession, data_dir: str, *, drop_day: date = DROP_DAY
) -> DataFrame:
    """Drill into an audience drop one attribute at a time to isolate the affected segment."""
    return audience_drop.drill_down(read_feed(spark, data_dir), drop_day)
