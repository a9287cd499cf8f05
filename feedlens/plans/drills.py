"""Recovery drills that simulate a scheduler retrying a failed job, using a new output directory.

Each drill must return the same result as the regular entry point. Use them to validate a new
cluster or file system before writing production tables to it.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import cube_loads, reporting
from feedlens.plans import cube
from feedlens.plans.defaults import COMPLETE_DAYS, RUN_DATE
from feedlens.plans.locations import read_events
from feedlens.session import new_scratch_path
from feedlens.sources.inputs import read_logs
from feedlens.sources.outbox import Outbox

REPORT_TIME = datetime.combine(RUN_DATE, time(11))


def retried_cube_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's data twice and return the resulting cube."""
    output = new_scratch_path(spark)
    cube.daily_cube_load(spark, data_dir, output=output)
    return cube.daily_cube_load(spark, data_dir, output=output)


def resumed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after its first step, resume it and return the resulting cube."""
    output = new_scratch_path(spark)
    cube_loads.backfill(
        read_events(spark, data_dir), output, COMPLETE_DAYS, max_steps=1
    )
    return cube.cube_backfill(spark, data_dir, output=output)


def retried_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the reports with late-arriving rows, deliver twice and return the delivered reports."""
    output, (feed_df, messages_df) = new_scratch_path(spark), read_logs(spark, data_dir)
    reporting.publish_morning_reports(feed_df, messages_df, output, REPORT_TIME)
    reporting.publish_feed_report(feed_df, output, RUN_DATE)
    reporting.publish_app_report(feed_df, messages_df, output, RUN_DATE)
    outbox = Outbox(spark, output)
    destination = f"{output}/delivered"
    outbox.deliver(destination)
    return reporting.explode_chart_points(outbox.deliver(destination))
