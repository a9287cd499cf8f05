"""Test that stream replay stages history in the landing area without buffering it in task memory."""

from __future__ import annotations

import pytest

from feedlens.plans import live, live_sql
from tests.support import (
    assert_rows_equal,
    day,
    query_duckdb,
    message,
    view,
    write_inputs,
)
from tests.task_metrics import recorded_tasks

# Adjacent rows belong to different replay batches.
NOON_TIMESTAMPS = ["2023-10-19 12:00", "2023-08-25 12:00", "2023-09-20 12:00"]
FEED = [view(user, ts) for user in range(3_001) for ts in NOON_TIMESTAMPS]
MESSAGES = [
    message(user, user + 1, ts) for user in range(2_001) for ts in NOON_TIMESTAMPS
]


@pytest.fixture
def check_replay(spark, tmp_path, output):
    def check(query, reference_sql, experiments=(), **logs):
        data_dir = write_inputs(tmp_path / "inputs", experiments=experiments, **logs)
        with recorded_tasks(spark, tmp_path) as tasks:
            actual_df = query(spark, data_dir, output=output)
        for rows in logs.values():
            assert [
                task.peak_bytes for task in tasks if task.rows_written == len(rows)
            ] == [0]
        expected = query_duckdb(data_dir, reference_sql)
        assert expected
        assert_rows_equal(actual_df, expected)

    return check


def test_alert_history_is_staged_without_buffering(check_replay):
    logs = {"feed_actions": FEED, "message_actions": MESSAGES}
    check_replay(live.stream_alerts, live_sql.STREAM_ALERTS, **logs)


def test_cube_history_is_staged_without_buffering(check_replay):
    logs = {"feed_actions": FEED, "message_actions": MESSAGES}
    check_replay(live.stream_cube_upsert, live_sql.STREAM_CUBE_UPSERT, **logs)


def test_kpi_history_is_staged_without_buffering(check_replay):
    check_replay(live.stream_daily_kpis, live_sql.STREAM_DAILY_KPIS, feed_actions=FEED)


def test_experiment_history_is_staged_without_buffering(check_replay):
    groups = {"control_group": 1, "treatment_group": 2}
    active_experiment = {"experiment_id": 1, "start_date": day("2023-08-21"), **groups}
    tables = {"feed_actions": FEED, "experiments": [active_experiment]}
    check_replay(
        live.stream_experiment_monitor, live_sql.STREAM_EXPERIMENT_MONITOR, **tables
    )
