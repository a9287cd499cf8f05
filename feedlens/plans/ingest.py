"""Export line ingestion, plus data quality checks and partitioning for the raw logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.measures import ATTRIBUTES
from feedlens.jobs import ingest
from feedlens.operators import log_health
from feedlens.plans.defaults import NOW
from feedlens.plans.locations import resolve_output_dir, read_events, refresh_table
from feedlens.session import session_settings
from feedlens.sources.inputs import read_feed, read_lines, read_logs
from feedlens.streaming.sizing import high_cardinality_agg_conf


def event_lines_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest valid export lines as typed events, quarantine the rest and return the events."""
    store = ingest.ingest_lines(
        read_lines(spark, data_dir), resolve_output_dir(spark, output)
    )
    id_cols = ["line_id", "service", "user_id", "post_id", "receiver_id"]
    return store.events().select(*id_cols, "action", "time", *ATTRIBUTES, "exp_group")


def event_lines_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines with a rejection reason so they can be fixed and re-sent."""
    rejected = ingest.quarantine_lines(
        read_lines(spark, data_dir), resolve_output_dir(spark, output)
    )
    return rejected.select("line_id", "file_name", "reason", "raw_line")


def event_lines_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Merge re-sent exports into copies of both logs, inserting only missing events."""
    output = resolve_output_dir(spark, output)
    ingest.copy_logs(*read_logs(spark, data_dir), ingest.merged_logs_path(output))
    return ingest.merge_lines(read_lines(spark, data_dir), output, now)


def event_log_quality(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count nulls, unknown codes, duplicates, late rows and future timestamps per log and day.

    Nearly every row is unique, so a task that checks for duplicates holds all of its input rows.
    The partition count therefore scales with log size, both before and after the shuffle.
    """
    events = read_events(spark, data_dir)
    with session_settings(spark, high_cardinality_agg_conf(events)):
        return refresh_table(
            log_health.count_daily_quality_issues(events), output, "log_quality"
        )


def feed_log_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed log and rewrite it partitioned by date."""
    return ingest.compact_feed(
        read_feed(spark, data_dir), resolve_output_dir(spark, output)
    )


def logs_by_date(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy all rows of both logs into date partitions and return the daily row counts.

    Jobs that read from ``output`` can then use partition pruning. An unpartitioned log allows no
    file skipping, because every file contains late rows and incorrect timestamps.
    """
    output = resolve_output_dir(spark, output)
    ingest.copy_logs(*read_logs(spark, data_dir), output, refresh=True)
    return ingest.count_rows_per_day(spark, output, "row_count")
