"""Replay stored tables through a streaming job and return its output table.

Rows are delivered in batches, in arrival order, and the job is stopped and restarted after each
batch. Rerunning an entry point with the same output is idempotent: it processes only the files
added to ``<output>/landing/<table>`` since the previous run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedlens.functions.clock import timestamp_ntz_lit
from feedlens.jobs.cube_loads import cube_table
from feedlens.jobs.ingest import LineStore
from feedlens.periods import Period, start_of_day
from feedlens.plans.defaults import COHORT_DAYS, LOGS_START, NOW, RUN_DATE
from feedlens.plans.locations import resolve_output_dir
from feedlens.sources.inputs import read_experiments, read_lines, read_table
from feedlens.sources.schemas import EVENT_LINES, FEED_ACTIONS, MESSAGE_ACTIONS
from feedlens.streaming import monitoring, upserts
from feedlens.streaming.landing import LandingZone
from feedlens.streaming.replay import replay_in_batches

DAYS_PER_DELIVERY = 21
LINE_DELIVERIES = 3
BOTH_LOGS = (FEED_ACTIONS, MESSAGE_ACTIONS)

StreamingJob = Callable[[LandingZone, str], DataStreamWriter]


def _replay(
    spark: SparkSession,
    data_dir: str,
    logs: Sequence[str],
    job: StreamingJob,
    output: str | None,
    clock: tuple[date, datetime] | None = None,
) -> str:
    """Run ``job`` over every row of ``logs`` and return the output location.

    Jobs that finalize time windows require ``clock``, a tuple of start date and current time.
    """
    output = resolve_output_dir(spark, output)
    landing = LandingZone(spark, f"{output}/landing")
    since, now = clock or (LOGS_START, NOW)
    days = Period(since, now.date()).days
    boundaries = [
        start_of_day(day) for day in days[DAYS_PER_DELIVERY::DAYS_PER_DELIVERY]
    ]
    tables = {log: read_table(spark, data_dir, log) for log in logs}
    writer = job(landing, output)
    for batch_index in replay_in_batches(
        landing, tables, "loaded_at", [timestamp_ntz_lit(ts) for ts in boundaries]
    ):
        if clock:
            landing.advance_clock(since, [*boundaries, now][batch_index])
        landing.drain(writer)
    return output


def stream_15min_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LOGS_START,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Stream 15-minute metrics for both services, publishing each window after it closes."""
    job = monitoring.keep_quarter_hours
    output = _replay(spark, data_dir, BOTH_LOGS, job, output, clock=(since, now))
    return monitoring.read_quarter_hour_metrics(spark, output)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LOGS_START,
    now: datetime = NOW,
    output: str | None = None,
) -> DataFrame:
    """Check each 15-minute window for anomalies as it closes and publish each alert once."""
    job = partial(monitoring.keep_alerts, since=since)
    output = _replay(spark, data_dir, BOTH_LOGS, job, output, clock=(since, now))
    return monitoring.read_alerts(spark, output)


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain daily KPIs from the feed stream, updating past days as late events arrive."""
    output = _replay(spark, data_dir, [FEED_ACTIONS], upserts.keep_daily_kpis, output)
    return upserts.kpi_table(spark, output).read()


def stream_cube_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the gender, age and OS cube from the feed and message streams."""
    output = _replay(spark, data_dir, BOTH_LOGS, upserts.keep_cube, output)
    return cube_table(spark, output).read()


def stream_audience_both(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit one row per user and day as soon as the user appears in both streams that day."""
    output = _replay(spark, data_dir, BOTH_LOGS, upserts.keep_audience_both, output)
    return upserts.audience_table(spark, output).read()


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    lookback: int = COHORT_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Stream feed cohort retention, reassigning a user's cohort if an older event arrives late."""
    output = _replay(
        spark, data_dir, [FEED_ACTIONS], upserts.keep_cohort_retention, output
    )
    return upserts.read_cohort_cells(spark, output, Period.lookback(run_date, lookback))


def stream_experiment_monitor(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain user counts, likes, views and pooled CTR per experiment arm from the feed stream."""
    job = partial(
        upserts.keep_experiment_arms, experiments=read_experiments(spark, data_dir)
    )
    output = _replay(spark, data_dir, [FEED_ACTIONS], job, output)
    return upserts.arm_table(spark, output).read()


def stream_lines_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest export lines as they arrive and count accepted and rejected lines per file."""
    lines = read_lines(spark, data_dir)
    output = resolve_output_dir(spark, output)
    landing = LandingZone(spark, f"{output}/landing")
    writer = upserts.keep_lines(landing, output)
    probabilities = [i / LINE_DELIVERIES for i in range(1, LINE_DELIVERIES)]
    boundaries = [
        F.lit(quantile)
        for quantile in lines.approxQuantile("line_id", probabilities, 0.05)
    ]
    for _ in replay_in_batches(landing, {EVENT_LINES: lines}, "line_id", boundaries):
        landing.drain(writer)
    lines_by_file = LineStore(spark, output).lines().groupBy("file_name", "service")
    return lines_by_file.agg(
        F.count_if(F.isnull("reason")).alias("accepted"),
        F.count("reason").alias("rejected"),
    )
