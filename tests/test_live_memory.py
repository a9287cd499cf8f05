"""Test that per-task memory in streaming jobs stays bounded as the event logs grow."""

from __future__ import annotations

from pathlib import Path

import pytest

from feedlens.plans import live, live_sql
from feedlens.session import STATE_STORE_SETTINGS, session_settings
from feedlens.streaming import replay, sizing
from tests.support import (
    assert_rows_equal,
    day,
    query_duckdb,
    message,
    view,
    write_inputs,
)
from tests.task_metrics import recorded_tasks

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
# Each state store provider checkpoints a batch with a different file suffix.
ON_DISK, ON_HEAP = {".changelog"}, {".delta"}
RETURNING_USER_VIEWS = [
    view(user, f"2023-{date} 12:00")
    for date in ("08-25", "10-19")
    for user in range(50)
]


@pytest.fixture
def plain_session(spark):
    """Return a new session with the state store settings unset."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for key in STATE_STORE_SETTINGS:
        session.conf.unset(key)
    return session


def get_state_file_suffixes(output):
    state_files = Path(output).glob("streams/*/progress/state/*/*/1.*")
    return {path.suffixes[0] for path in state_files}


def test_large_cube_batch_is_split_across_more_tasks(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8_000)
    visits = [(user, f"2023-10-{3 + user % 16:02} 12:00") for user in range(3_000)]
    data_dir = write_inputs(
        tmp_path / "inputs",
        feed_actions=[view(user, time) for user, time in visits],
        message_actions=[message(user, user + 16, time) for user, time in visits],
    )
    settings = {
        "spark.sql.shuffle.partitions": "1",
        # By default AQE coalesces partitions under 1 MB, which is all of them in this test.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with session_settings(spark, settings), recorded_tasks(spark, tmp_path) as tasks:
        actual_df = live.stream_cube_upsert(spark, data_dir, output=output)
    activity_row_count = 3 * len(visits)
    assert max(task.rows_fetched for task in tasks) < activity_row_count / 4
    assert_rows_equal(actual_df, query_duckdb(data_dir, live_sql.STREAM_CUBE_UPSERT))


@pytest.mark.parametrize(
    ("size", "limit"),
    [(None, 2**23), ("1GB", 2**23), ("134217728b", 2**23), ("2m", 2**21), ("500", 500)],
)
def test_small_task_conf_never_increases_task_sizes(spark, size, limit):
    session = spark.newSession()
    for key in sizing.TASK_SIZES:
        session.conf.unset(key)
        if size:
            session.conf.set(key, size)
    assert sizing.small_task_conf(session) == dict.fromkeys(
        sizing.TASK_SIZES, str(limit)
    )


def test_kpi_state_is_off_heap_by_default(plain_session, tmp_path, output):
    data_dir = write_inputs(tmp_path / "inputs", feed_actions=RETURNING_USER_VIEWS)
    actual_df = live.stream_daily_kpis(plain_session, data_dir, output=output)
    assert get_state_file_suffixes(output) == ON_DISK
    assert plain_session.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    assert_rows_equal(actual_df, query_duckdb(data_dir, live_sql.STREAM_DAILY_KPIS))


def test_uses_configured_state_store_provider(plain_session, tmp_path, output):
    plain_session.conf.set(STATE_STORE_PROVIDER_KEY, HDFS_STATE_STORE_PROVIDER)
    data_dir = write_inputs(tmp_path / "inputs", feed_actions=RETURNING_USER_VIEWS[:1])
    live.stream_daily_kpis(plain_session, data_dir, output=output)
    assert get_state_file_suffixes(output) == ON_HEAP


def test_duplicates_across_arrow_batches_are_aggregated_before_state_store(
    plain_session, tmp_path, output
):
    plain_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    data_dir = write_inputs(
        tmp_path / "inputs", feed_actions=RETURNING_USER_VIEWS[:50] * 40
    )
    with recorded_tasks(plain_session, tmp_path) as tasks:
        actual_df = live.stream_daily_kpis(plain_session, data_dir, output=output)
    user_count, post_count = 50, 1
    assert max(task.rows_shuffled for task in tasks) == user_count + post_count
    assert_rows_equal(actual_df, query_duckdb(data_dir, live_sql.STREAM_DAILY_KPIS))


def test_experiment_state_is_off_heap_by_default(plain_session, tmp_path, output):
    groups = {"control_group": 1, "treatment_group": 2}
    active_experiment = {"experiment_id": 1, "start_date": day("2023-08-21"), **groups}
    data_dir = write_inputs(
        tmp_path / "inputs",
        feed_actions=RETURNING_USER_VIEWS,
        experiments=[active_experiment],
    )
    actual_df = live.stream_experiment_monitor(plain_session, data_dir, output=output)
    assert get_state_file_suffixes(output) == ON_DISK
    assert [(arm.side, arm.users, arm.views) for arm in actual_df.collect()] == [
        ("control", 50, 100)
    ]


def test_large_input_batch_is_read_by_more_tasks(
    plain_session, tmp_path, output, monkeypatch
):
    for module in (replay, sizing):
        monkeypatch.setattr(module, "BYTES_PER_TASK", 16_000)
    groups = {"control_group": 1, "treatment_group": 2}
    active_experiment = {"experiment_id": 1, "start_date": day("2023-08-21"), **groups}
    feed_rows = [view(user, "2023-10-19 12:00") for user in range(20_000)]
    data_dir = write_inputs(
        tmp_path / "inputs", feed_actions=feed_rows, experiments=[active_experiment]
    )
    original_sizes = [plain_session.conf.get(key) for key in sizing.TASK_SIZES]
    with recorded_tasks(plain_session, tmp_path) as tasks:
        actual_df = live.stream_experiment_monitor(
            plain_session, data_dir, output=output
        )
    assert max(task.rows_shuffled for task in tasks) < len(feed_rows) / 4
    assert [plain_session.conf.get(key) for key in sizing.TASK_SIZES] == original_sizes
    assert_rows_equal(
        actual_df, query_duckdb(data_dir, live_sql.STREAM_EXPERIMENT_MONITOR)
    )
