from __future__ import annotations

from pathlib import Path

import pytest

from feedlens.jobs import cube_loads, profile_loads
from feedlens.jobs.cube_loads import cube_table
from feedlens.periods import Period
from feedlens.plans.cube import (
    cube_archive_merge,
    cube_late_restatement,
    user_profile_upsert,
)
from feedlens.plans.locations import read_events
from tests.support import (
    day,
    make_events_df,
    like,
    message,
    collect_sorted_tuples,
    view,
    write_inputs,
)
from tests.task_metrics import recorded_tasks

NOON = "2023-10-19 12:00"
USER_PROFILES = {
    1: {"gender": 0, "age": 20, "os": "iOS"},
    2: {"gender": 1, "age": 30, "os": "Android"},
    3: {"gender": 0, "age": 40, "os": "Android"},
    4: {"gender": 1, "age": 20, "os": "iOS"},
}


@pytest.fixture
def one_day(spark):
    feed_rows = [view(user, NOON, **USER_PROFILES[user]) for user in (1, 1, 1, 2, 2, 4)]
    feed_rows += [like(user, NOON, **USER_PROFILES[user]) for user in (1, 4)]
    message_pairs = [(1, 2), (1, 2), (2, 1), (3, 1), (3, 5)]
    return make_events_df(
        spark,
        feed_rows,
        [
            message(sender, receiver, NOON, **USER_PROFILES[sender])
            for sender, receiver in message_pairs
        ],
    )


def list_data_files(output):
    return set(Path(output, "cube").glob("*/*.parquet"))


def test_reload_clears_partition_with_no_qualifying_rows(spark, one_day, output):
    cube_loads.load_yesterday(one_day, output, day("2023-10-20"))
    cube_loads.load_yesterday(
        one_day.filter("service = 'feed'"), output, day("2023-10-20")
    )
    assert cube_table(spark, output).read().isEmpty()


def test_restatement_scans_logs_once_for_late_rows(spark, tmp_path, output):
    def count_scans(run_name):
        (tmp_path / run_name).mkdir()
        with recorded_tasks(spark, tmp_path / run_name) as tasks:
            cube_loads.restate_late_days(
                events_df, output, Period(day("2023-10-19"), day("2023-10-19"))
            )
        return round(sum(task.rows_read for task in tasks) / len(feed_rows))

    feed_rows = [view(user, NOON) for user in range(1_000)] + [
        like(1, NOON, loaded_at="2023-10-22")
    ]
    logs = {"feed_actions": feed_rows, "message_actions": [message(1, 2, NOON)]}
    events_df = read_events(spark, write_inputs(tmp_path / "inputs", **logs))
    detection_scans, rebuild_scans = 1, 1
    assert [count_scans("first"), count_scans("again")] == [
        detection_scans + rebuild_scans,
        detection_scans,
    ]


def test_late_event_does_not_overwrite_newer_attribute(spark, output):
    feed_rows = [
        view(1, "2023-10-17 10:00", os="Android", age=None),
        view(1, "2023-10-16 10:00", os="iOS", age=30, loaded_at="2023-10-19 10:00"),
    ]
    profiles_df = profile_loads.load_profiles_incrementally(
        make_events_df(spark, feed_rows), output, day("2023-10-18")
    )
    assert collect_sorted_tuples(profiles_df, "feed_rows", "os", "age") == [
        (2, "Android", 30)
    ]


def test_incremental_profile_load_completes_partial_day(spark, output, monkeypatch):
    def load_profiles(since):
        profiles_df = profile_loads.load_profiles_incrementally(
            make_events_df(spark, feed_rows), output, day(since)
        )
        return collect_sorted_tuples(profiles_df, "user_id", "feed_rows")

    monkeypatch.setattr(profile_loads, "FOLD_AFTER", 2)
    feed_rows = [
        view(1, f"2023-10-{day_of_month} 18:00") for day_of_month in (16, 17, 19, 20)
    ]
    assert load_profiles("2023-10-18") == [(1, 4)]
    completed_day_files = set(
        Path(output).glob("user_profiles/changes/through=2023-10-1?/*.parquet")
    )

    feed_rows += [
        view(1, "2023-10-20 21:00"),
        view(2, "2023-10-20 22:00"),
        view(1, "2023-10-22 09:00"),
    ]
    assert (
        load_profiles("2023-10-22") == load_profiles("2023-10-18") == [(1, 6), (2, 1)]
    )
    assert len(completed_day_files) == 2 and all(
        path.exists() for path in completed_day_files
    )
    assert Path(output, "user_profiles/base/through=2023-10-19").exists()
