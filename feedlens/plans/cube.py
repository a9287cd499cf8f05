"""Entry points for the gender, age and OS cube and the per-user tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import cube_loads, profile_loads
from feedlens.operators import cube
from feedlens.periods import DAY, Period
from feedlens.plans.defaults import COMPLETE_DAYS, LOGS_START, RUN_DATE
from feedlens.plans.locations import resolve_output_dir, read_events
from feedlens.sources.inputs import read_feed, read_messages, read_table
from feedlens.sources.schemas import CUBE_ARCHIVE
from feedlens.sources.tsv import read_tsv, write_tsv

# Exclude yesterday, because its nightly load has not run yet.
LOADED_DAYS = Period(LOGS_START, RUN_DATE - 2 * DAY)
FIRST_MERGE = RUN_DATE - 2 * DAY


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and likes by day, user and attributes, as a base table for ad hoc queries."""
    return cube.user_feed_daily(read_feed(spark, data_dir))


def user_message_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent and received, and distinct recipients and senders, per day and user."""
    return cube.user_message_daily(read_messages(spark, data_dir))


def cube_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube for all dates and users, including single-service and receive-only users."""
    return cube.dimension_cube(read_events(spark, data_dir), population="all")


def cube_tsv_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the cube for all dates as TSV and read it back."""
    path = f"{resolve_output_dir(spark, output)}/cube_export/all"
    write_tsv(cube.dimension_cube(read_events(spark, data_dir)), path)
    return read_tsv(spark, path, cube.CUBE_SCHEMA)


def daily_cube_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load yesterday's data into the cube table, export it as TSV and return the full table."""
    output = resolve_output_dir(spark, output)
    cube_loads.load_yesterday(read_events(spark, data_dir), output, run_date)
    return cube_loads.cube_table(spark, output).read()


def cube_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = COMPLETE_DAYS,
    days_per_step: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Backfill the cube table over ``period``, skipping dates that are already loaded."""
    output = resolve_output_dir(spark, output)
    cube_loads.backfill(read_events(spark, data_dir), output, period, days_per_step)
    return cube_loads.cube_table(spark, output).read()


def cube_archive_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Import the archived cube, recompute recent dates and deduplicate dates loaded twice."""
    output = resolve_output_dir(spark, output)
    cube_loads.import_archive(read_table(spark, data_dir, CUBE_ARCHIVE), output)
    cube_loads.merge_and_repair(
        read_events(spark, data_dir), output, Period.before(run_date, days)
    )
    return cube_loads.cube_table(spark, output).read()


def cube_late_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = LOADED_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Restate dates with events that arrived after their nightly load and return the changed rows.

    Dates missing from the table are first built as of their nightly load time.
    """
    events_df = read_events(spark, data_dir)
    output = resolve_output_dir(spark, output)
    cube_loads.load_point_in_time(events_df, output, period)
    return cube_loads.restate_late_days(events_df, output, period)


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_MERGE,
    output: str | None = None,
) -> DataFrame:
    """Load user profiles from events that arrived before ``since``, then upsert day by day."""
    events_df = read_events(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return profile_loads.load_profiles_incrementally(events_df, output, since)
