"""Tests comparing sketch estimates with exact results."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from feedlens.jobs.sketch_loads import update_sketches
from feedlens.operators import sketches
from feedlens.periods import Period
from feedlens.plans import experiments
from tests.support import day, make_events_df, collect_sorted_tuples, view


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_only_new_days_and_days_with_late_rows_are_sketched(spark, output):
    def update_and_get_written_days(run_date):
        files_before = set(Path(output).glob("daily_sketches/*/*.parquet"))
        update_sketches(
            make_events_df(spark, feed_rows), output, Period.before(day(run_date))
        )
        files_after = set(Path(output).glob("daily_sketches/*/*.parquet"))
        return sorted(path.parent.name[-2:] for path in files_after - files_before)

    feed_rows = [view(1, f"2023-10-0{date}") for date in (1, 2, 3)]
    assert [
        update_and_get_written_days("2023-10-03"),
        update_and_get_written_days("2023-10-03"),
    ] == [["01", "02"], []]
    feed_rows.append(view(2, "2023-10-01", loaded_at="2023-10-04"))
    assert update_and_get_written_days("2023-10-04") == ["01", "03"]


def test_high_cardinality_sketches_are_accurate_size_bounded_and_ignore_duplicates(
    spark,
):
    def make_users_df(service, start_id, end_id, event_date):
        columns = [
            "id AS user_id",
            f"'{service}' AS service",
            f"DATE '{event_date}' AS date",
        ]
        return spark.range(start_id, end_id).selectExpr(*columns, "'ads' AS source")

    events_df = (
        make_users_df("feed", 0, 200_000, "2023-10-02")
        .union(make_users_df("feed", 100_000, 300_000, "2023-10-03"))
        .union(make_users_df("messenger", 200_000, 400_000, "2023-10-03"))
    )
    (overlap,) = collect_sorted_tuples(sketches.estimate_weekly_overlap(events_df))
    assert overlap[1:] == pytest.approx([300_000, 200_000, 100_000, 200_000], abs=8_000)
    assert collect_sorted_tuples(
        sketches.estimate_weekly_overlap(events_df.union(events_df).repartition(3))
    ) == [overlap]

    sketches_df = sketches.build_daily_sketches(events_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) <= 129 * 1024
    latest_row = collect_sorted_tuples(
        sketches.estimate_rolling_active_users(sketches_df).where("service = 'feed'")
    )[-1]
    assert latest_row[3:] == pytest.approx([200_000, 300_000, 300_000], rel=0.03)


def test_finds_heavy_hitters_in_high_cardinality_ids(spark):
    user_id_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END"
    )
    events_df = spark.range(600_000).selectExpr(
        f"{user_id_expr} AS user_id",
        "id AS post_id",
        "CAST(NULL AS BIGINT) AS receiver_id",
    )
    expected_count = pytest.approx(3000, abs=600)
    assert collect_sorted_tuples(sketches.find_heavy_hitters(events_df, events_df)) == [
        ("feed_user", -1, expected_count),
        ("sender", -1, expected_count),
    ]
