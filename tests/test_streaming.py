"""Tests for streaming jobs across micro-batches: window closing, late data and crash recovery."""

from __future__ import annotations

import os
import time
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedlens.jobs.cube_loads import cube_table
from feedlens.jobs.ingest import LineStore, ingest_lines
from feedlens.periods import QUARTER_HOUR, Period
from feedlens.plans.live import stream_daily_kpis
from feedlens.plans.live_sql import STREAM_CUBE_UPSERT
from feedlens.sources import tables as table_kinds
from feedlens.sources.outbox import Outbox
from feedlens.sources.schemas import (
    EVENT_LINES,
    EXPERIMENTS,
    FEED_ACTIONS,
    MESSAGE_ACTIONS,
    SCHEMAS,
)
from feedlens.sources.tables import CompactingTable, AppendOnlyTable, PartitionedTable
from feedlens.streaming import monitoring, upserts
from feedlens.streaming.landing import LandingZone
from tests.support import (
    make_arrow_table,
    to_datetime,
    day,
    make_input_df,
    like,
    message,
    stop_at,
    collect_sorted_tuples,
    view,
    write_inputs,
)
from tests.task_metrics import recorded_tasks

TODAY = day("2023-10-20")
COHORT_PERIOD = Period.lookback(TODAY, 30)
RUNNING_EXPERIMENT = {
    "experiment_id": 1,
    "start_date": TODAY,
    "control_group": 1,
    "treatment_group": 2,
}


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"), partitions=2)


def land_batch(landing, now=None, days_old=0, **rows_by_table):
    for name, rows in rows_by_table.items():
        path = f"{landing.folder(name)}/{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), path)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
    if now:
        landing.advance_clock(TODAY, to_datetime(f"{TODAY} {now}"))


def drain_with_crash_and_restart(landing, job, target_class, method_name, call=1):
    """Fail a micro-batch after one of its writes, then restart the job to reprocess it."""
    with stop_at(target_class, method_name, call, after=True), pytest.raises(
        StreamingQueryException
    ):
        landing.drain(job)
    landing.drain(job)


def make_view_today(user_id, event_time, loaded_at=None):
    return view(
        user_id, f"{TODAY} {event_time}", loaded_at=f"{TODAY} {loaded_at or event_time}"
    )


def make_export_line(line_id, raw_line="1\t2\t2023-10-19 10:00:00\t0\t20\tiOS\tads"):
    return {
        "line_id": line_id,
        "file_name": "a.tsv",
        "service": "messenger",
        "raw_line": raw_line,
    }


def test_advancing_clock_closes_windows_and_evicts_their_state(spark, landing, output):
    job = monitoring.keep_quarter_hours(landing, output)

    def read_closed_windows():
        return collect_sorted_tuples(
            monitoring.read_quarter_hour_metrics(spark, output), "ts", "users", "views"
        )

    future_dated_rows = [
        view(8, "2024-06-01", loaded_at=f"{TODAY} 10:02"),
        view(9, "2024-06-01"),
    ]
    first_batch = [
        make_view_today(1, "10:01"),
        make_view_today(1, "10:14"),
        make_view_today(2, "10:15"),
        *future_dated_rows,
    ]
    land_batch(landing, "10:29", feed_actions=first_batch)
    landing.drain(job)
    assert read_closed_windows() == []

    batch_with_late_rows = [
        make_view_today(3, "10:05", "10:29:59"),
        make_view_today(4, "10:02", "10:30"),
        make_view_today(3, "10:46"),
    ]
    land_batch(landing, "10:50", feed_actions=batch_with_late_rows)
    drain_with_crash_and_restart(landing, job, AppendOnlyTable, "append", call=2)
    assert read_closed_windows() == [
        (to_datetime(f"{TODAY} 10:00"), 2, 3),
        (to_datetime(f"{TODAY} 10:15"), 1, 1),
    ]

    land_batch(landing, "12:00")
    query = job.start()
    query.awaitTermination()
    assert read_closed_windows()[2:] == [(to_datetime(f"{TODAY} 10:45"), 1, 1)]
    tick_state_rows, future_user_state_rows = 2 * 2, 1
    total_state_rows = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    assert total_state_rows == tick_state_rows + future_user_state_rows


def test_empty_window_alerts_once_despite_batch_retry(spark, landing, output):
    job = monitoring.keep_alerts(landing, output, TODAY)
    baseline_rows = [
        view(1, to_datetime(f"{TODAY} 00:00") + n * QUARTER_HOUR) for n in range(8)
    ]
    land_batch(landing, "02:15", feed_actions=baseline_rows)
    landing.drain(job)
    assert monitoring.read_alerts(spark, output).isEmpty()

    land_batch(landing, "02:30")
    drain_with_crash_and_restart(landing, job, Outbox, "publish")
    empty_window_start = to_datetime(f"{TODAY} 02:00")
    alerts = collect_sorted_tuples(
        monitoring.read_alerts(spark, output), "ts", "metric", "value", "deviation"
    )
    assert alerts == [
        (empty_window_start, "users", 0, 1),
        (empty_window_start, "views", 0, 1),
    ]
    delivered_df = Outbox(spark, output).deliver(f"{output}/delivered")
    expected_chart_values = [1] * 8 + [0]
    actual = collect_sorted_tuples(delivered_df, "subject", "points.value")
    assert actual == [
        ("feed users", expected_chart_values),
        ("feed views", expected_chart_values),
    ]


def test_late_rows_update_only_their_date_partition(spark, landing, output):
    job = upserts.keep_daily_kpis(landing, output)
    land_batch(landing, feed_actions=[view(1, "2023-10-01"), view(1, "2023-10-02")])
    landing.drain(job)
    unaffected_partition = Path(output, "daily_kpis", "date=2023-10-02")
    files_before = set(unaffected_partition.iterdir())

    land_batch(
        landing,
        feed_actions=[like(1, "2023-10-01"), view(2, "2023-10-01", post_id=None)],
    )
    drain_with_crash_and_restart(landing, job, PartitionedTable, "overwrite")
    assert collect_sorted_tuples(upserts.kpi_table(spark, output).read()) == [
        (day("2023-10-01"), 2, 1, 2, 1, 0.5),
        (day("2023-10-02"), 1, 1, 1, 0, 0.0),
    ]
    assert set(unaffected_partition.iterdir()) == files_before


def test_first_message_backfills_earlier_feed_rows_into_cube(spark, landing, output):
    job = upserts.keep_cube(landing, output)
    land_batch(landing, feed_actions=[view(1, "2023-10-01"), like(1, "2023-10-01")])
    landing.drain(job)
    assert cube_table(spark, output).read().isEmpty()

    land_batch(landing, message_actions=[message(1, 1, "2023-10-01")] * 2)
    drain_with_crash_and_restart(landing, job, AppendOnlyTable, "append")
    os_slice_df = cube_table(spark, output).read().filter("dimension = 'os'")
    assert collect_sorted_tuples(os_slice_df) == [
        (day("2023-10-01"), "os", "iOS", 1, 1, 2, 2, 1, 1)
    ]


def test_cube_reads_each_input_row_once(spark, landing, tmp_path, output):
    noon, users = f"{TODAY} 12:00", range(1_000)
    feed_rows = [view(user, noon) for user in users]
    land_batch(
        landing,
        feed_actions=feed_rows,
        message_actions=[message(user, 0, noon) for user in users],
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        landing.drain(upserts.keep_cube(landing, output))
    assert sum(task.rows_read for task in tasks) == pytest.approx(
        2 * len(users), abs=100
    )
    assert (
        collect_sorted_tuples(
            cube_table(spark, output).read(), "views", "users_received"
        )
        == [(1000, 1000)] * 3
    )


def test_user_is_emitted_once_regardless_of_service_order(spark, landing, output):
    job = upserts.keep_audience_both(landing, output)
    noon = "2023-10-01 12:00"

    def land_user_events(viewers, senders):
        feed_rows = [view(user, noon) for user in viewers]
        land_batch(
            landing,
            feed_actions=feed_rows,
            message_actions=[message(u, None, noon) for u in senders],
        )

    land_user_events([1, 3], [2, 3])
    landing.drain(job)
    land_user_events([2, 3, 4], [1, 3])
    drain_with_crash_and_restart(landing, job, AppendOnlyTable, "append")
    assert collect_sorted_tuples(
        upserts.audience_table(spark, output).read(), "user_id"
    ) == [(1,), (2,), (3,)]


def test_earlier_event_reassigns_user_and_removes_empty_cohort(spark, landing, output):
    job = upserts.keep_cohort_retention(landing, output)
    first_batch = [view(1, "2023-10-05"), view(2, "2023-10-03"), view(3, "2023-10-03")]
    land_batch(landing, feed_actions=first_batch)
    landing.drain(job)

    land_batch(landing, feed_actions=[view(1, "2023-10-03"), view(3, "2023-01-01")])
    drain_with_crash_and_restart(landing, job, PartitionedTable, "overwrite")
    expected = [
        (day("2023-10-03"), day("2023-10-03"), 2, 2, 1.0),
        (day("2023-10-03"), day("2023-10-05"), 2, 1, 0.5),
    ]
    assert (
        collect_sorted_tuples(
            upserts.read_cohort_cells(spark, output, COHORT_PERIOD).drop("source")
        )
        == expected
    )
    earlier_period = Period.lookback(day("2023-10-04"), 30)
    assert (
        collect_sorted_tuples(
            upserts.read_cohort_cells(spark, output, earlier_period).drop("source")
        )
        == expected[:1]
    )

    land_batch(landing, feed_actions=[view(2, "2023-10-21")])
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 1
    for operator in query.lastProgress.stateOperators:
        assert (
            operator.numRowsUpdated == 1 and "rocksdbPutCount" in operator.customMetrics
        )


def test_experiment_arms_deduplicate_users_across_micro_batches(
    spark, tmp_path, output
):
    landing = LandingZone(spark, str(tmp_path / "landing"), max_files=1, partitions=2)
    job = upserts.keep_experiment_arms(
        landing, output, make_input_df(spark, EXPERIMENTS, [RUNNING_EXPERIMENT])
    )
    for make_event in (view, like, partial(view, exp_group=None)):
        land_batch(landing, feed_actions=[make_event(1, f"{TODAY} 10:00")])
    drain_with_crash_and_restart(landing, job, PartitionedTable, "overwrite")
    assert collect_sorted_tuples(upserts.arm_table(spark, output).read()) == [
        (1, "control", 1, 1, 1, 1.0)
    ]


def test_lines_are_routed_once_across_batch_ingest_and_stream_restart(
    spark, landing, output
):
    lines = [
        make_export_line(0),
        make_export_line(1, None),
        make_export_line(2),
        make_export_line(3, None),
    ]
    ingest_lines(make_input_df(spark, EVENT_LINES, lines[:2]), output)
    land_batch(landing, event_lines=lines + lines[2:])
    drain_with_crash_and_restart(
        landing, upserts.keep_lines(landing, output), AppendOnlyTable, "append"
    )
    stored_df = ingest_lines(make_input_df(spark, EVENT_LINES, lines), output).lines()
    assert collect_sorted_tuples(stored_df, "line_id", "reason") == list(
        enumerate([None, "empty"] * 2)
    )


def test_file_with_month_old_mtime_is_processed_once(spark, landing, output):
    experiments_df = make_input_df(spark, EXPERIMENTS, [RUNNING_EXPERIMENT])
    noon = f"{TODAY} 12:00"
    job_factories = [
        upserts.keep_daily_kpis,
        partial(upserts.keep_experiment_arms, experiments=experiments_df),
        upserts.keep_cube,
        upserts.keep_audience_both,
        upserts.keep_cohort_retention,
        upserts.keep_lines,
    ]
    for user, days_old in ((1, 0), (2, 30)):
        logs = {
            "feed_actions": [view(user, noon)],
            "message_actions": [message(user, 9, noon)],
        }
        land_batch(
            landing, days_old=days_old, event_lines=[make_export_line(user)], **logs
        )
        for make_job in job_factories:
            landing.drain(make_job(landing, output))
    assert collect_sorted_tuples(
        upserts.kpi_table(spark, output).read(), "dau", "views"
    ) == [(2, 2)]
    assert collect_sorted_tuples(
        upserts.arm_table(spark, output).read(), "users", "views"
    ) == [(2, 2)]
    assert (
        collect_sorted_tuples(
            cube_table(spark, output).read(), "views", "messages_sent"
        )
        == [(2, 2)] * 3
    )
    assert collect_sorted_tuples(
        upserts.audience_table(spark, output).read(), "user_id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(
        upserts.read_cohort_cells(spark, output, COHORT_PERIOD), "cohort_size"
    ) == [(2,)]
    assert collect_sorted_tuples(LineStore(spark, output).lines(), "line_id") == [
        (1,),
        (2,),
    ]


def test_cube_recovers_from_crash_during_journal_compaction(
    spark, landing, output, monkeypatch
):
    monkeypatch.setattr(table_kinds, "FOLD_AFTER", 2)
    job = upserts.keep_cube(landing, output)
    noon = f"{TODAY} 12:00"
    for batch in range(4):
        land_batch(
            landing,
            feed_actions=[view(1, noon)],
            message_actions=[message(1, batch // 2, noon)],
        )
        if batch == 2:
            drain_with_crash_and_restart(landing, job, AppendOnlyTable, "append")
        landing.drain(job)
    counters = collect_sorted_tuples(
        cube_table(spark, output).read(), "views", "messages_sent", "users_sent"
    )
    assert counters == [(4, 4, 2)] * 3
    schema = {"event_date": "date", "views": "bigint"}
    journal = CompactingTable(
        spark, f"{output}/streams/cube_days/activity", schema, "event_date"
    )
    input_partitions = {Path(path).parent.name for path in journal.read().inputFiles()}
    assert input_partitions == {"load_id=-3", "load_id=3"}


def test_replay_resumes_after_crash_and_processes_live_files(spark, tmp_path, output):
    historical_rows = [view(1, f"2023-{date}") for date in ("08-25", "09-20", "10-19")]
    data_dir = write_inputs(tmp_path / "inputs", feed_actions=historical_rows)
    with stop_at(PartitionedTable, "overwrite", call=2), pytest.raises(
        StreamingQueryException
    ):
        stream_daily_kpis(spark, data_dir, output=output)
    land_batch(
        LandingZone(spark, f"{output}/landing"), feed_actions=[view(2, "2023-10-19")]
    )
    daily_views = collect_sorted_tuples(
        stream_daily_kpis(spark, data_dir, output=output), "date", "views"
    )
    assert [views for _, views in daily_views] == [1, 1, 2]
