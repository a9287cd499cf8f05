from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlens.jobs import ingest
from feedlens.operators.export_lines import FIELDS_BY_SERVICE, parse_lines
from feedlens.plans import ingest_sql
from feedlens.plans.ingest import (
    event_lines_ingest,
    event_lines_merge,
    event_lines_quarantine,
    event_log_quality,
    feed_log_compaction,
    logs_by_date,
)
from feedlens.session import session_settings
from feedlens.sources.inputs import read_feed
from feedlens.sources.schemas import EVENT_LINES
from feedlens.sources.tables import IntegrityError
from feedlens.streaming import sizing
from tests.support import (
    assert_rows_equal,
    query_duckdb,
    make_feed_df,
    make_input_df,
    message,
    collect_sorted_tuples,
    view,
    write_inputs,
)
from tests.task_metrics import recorded_tasks

VALID_FEED_FIELDS = dict(
    zip(
        FIELDS_BY_SERVICE["feed"],
        "1,2,view,2023-10-19 10:00:00,0,20,iOS,ads,1".split(","),
    )
)


def line(**overrides):
    return "\t".join({**VALID_FEED_FIELDS, **overrides}.values())


def make_event_lines_df(spark, raw_lines):
    rows = [
        {"line_id": n, "file_name": "a.tsv", "service": "feed", "raw_line": raw_line}
        for n, raw_line in enumerate(raw_lines)
    ]
    return make_input_df(spark, EVENT_LINES, rows)


def test_parse_lines_assigns_first_matching_rejection_reason(spark):
    # These lines are synthetic and intentionally malformed.
    cases = [
        (line(), None),
        (line(os="", source="\\N", age="-007", post_id=str(-(2**63))), None),
        (line(user_id="0" * 40 + "1", time="2024-02-29 23:59:59"), None),
        (None, "empty"),
        ("", "empty"),
        (line() + "\t", "field_count"),
        ("\t".join(VALID_FEED_FIELDS), "header"),
        (line(time="\\N", age="x"), "missing_value"),
        *[
            (line(age=value), "bad_number")
            for value in ("", " 1", "+1", "1.0", "２", str(2**31))
        ],
        (line(user_id=str(2**63), time="x"), "bad_number"),
        (line() + "\n", "bad_number"),
        (line(time="2023-02-29 10:00:00", action="x"), "bad_time"),
        (line(time="2023-10-19 23:59:60"), "bad_time"),
        (line(time="2023-10-19T10:00:00"), "bad_time"),
        (line(action="\\N"), "bad_action"),
        (line(action="View"), "bad_action"),
    ]
    parsed_df = parse_lines(
        make_event_lines_df(spark, [raw_line for raw_line, _ in cases])
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(parsed_df, "line_id", "raw_line", "reason")
    ] == cases


def test_overlapping_exports_append_only_new_lines(spark, output):
    lines_df = make_event_lines_df(spark, [line(), "", line(), line(user_id="5")])
    ingest.ingest_lines(lines_df.filter("line_id < 3"), output)
    store = ingest.ingest_lines(lines_df.filter("line_id > 1"), output)
    assert collect_sorted_tuples(store.lines(), "line_id") == [(0,), (1,), (2,), (3,)]


def test_duplicate_stored_line_raises_integrity_error(spark, output):
    lines_df = make_event_lines_df(spark, [line()])
    table = ingest.ingest_lines(lines_df, output).typed["feed"]
    table.append(table.read())
    with pytest.raises(IntegrityError):
        ingest.ingest_lines(lines_df, output)


def test_copy_log_skips_existing_copy_unless_refreshed(spark, output):
    def copy_and_count(users, **options):
        log_df = make_feed_df(spark, [view(user, "2023-10-19") for user in users])
        ingest.copy_log(log_df, output, "feed", **options)
        return ingest.get_log_table(spark, output, "feed").read().count()

    assert [
        copy_and_count([1]),
        copy_and_count([1, 2]),
        copy_and_count([1, 2], refresh=True),
    ] == [1, 1, 2]


def test_refreshed_copy_matches_source_after_correction_and_merge(
    spark, tmp_path, output
):
    export_row = {
        "line_id": 1,
        "file_name": "a.tsv",
        "service": "feed",
        "raw_line": line(),
    }
    original_rows = [view(1, "1970-01-01"), view(2, "2023-10-18")]
    original_dir = write_inputs(
        tmp_path / "before", feed_actions=original_rows, event_lines=[export_row]
    )
    logs_by_date(spark, original_dir, output=output)
    event_lines_merge(spark, original_dir, output=output)

    corrected_rows = [
        view(1, "2023-10-18"),
        original_rows[1],
        view(1, "2023-10-19 10:00", post_id=2),
    ]
    logs_by_date(
        spark,
        write_inputs(tmp_path / "after", feed_actions=corrected_rows),
        output=output,
    )
    assert_rows_equal(
        read_feed(spark, output).drop("event_date"), make_feed_df(spark, corrected_rows)
    )


def test_ingest_reads_only_affected_partitions(spark, output):
    ingest.ingest_lines(make_event_lines_df(spark, [line(), ""]), output)
    # Corrupt the existing files so that any attempt to read them fails.
    for path in Path(output).rglob("*.parquet"):
        path.write_bytes(b"not Parquet")
    new_lines_df = make_event_lines_df(spark, [line(time="2023-10-20 10:00:00"), ""])
    ingest.ingest_lines(
        new_lines_df.withColumn("line_id", new_lines_df.line_id + 2**30), output
    )


def test_copy_log_rejects_input_directory_as_destination(spark, output):
    log_df = make_feed_df(spark, [view(1, "2023-10-19")])
    log_df.write.parquet(f"{output}/feed_actions.parquet")
    with pytest.raises(FileExistsError):
        ingest.copy_log(log_df, output, "feed")


@pytest.mark.parametrize("events", [2_000, 8_000])
def test_compaction_bounds_rows_per_task_as_input_grows(
    spark, tmp_path, output, monkeypatch, events
):
    monkeypatch.setattr(ingest, "FOLDED_ROWS_PER_TASK", 250, raising=False)
    unique_rows = [
        view(1, "2023-10-19", post_id=post, os=None) for post in range(events)
    ]
    data_dir = write_inputs(
        tmp_path / "inputs", feed_actions=unique_rows + unique_rows[::10]
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        compacted_df = feed_log_compaction(spark, data_dir, output=output)
    buffered_row_counts = [task.rows_shuffled for task in tasks if task.peak_bytes]
    assert sum(buffered_row_counts) >= events
    assert max(buffered_row_counts) < 2 * 250
    assert_rows_equal(
        compacted_df, query_duckdb(data_dir, ingest_sql.FEED_LOG_COMPACTION)
    )


@pytest.mark.parametrize("events", [5_000, 20_000])
def test_quality_check_bounds_rows_per_task_as_input_grows(
    spark, tmp_path, output, monkeypatch, events
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8_000)
    feed_rows = [view(1, "2023-10-19", post_id=post) for post in range(events)]
    data_dir = write_inputs(
        tmp_path / "inputs", feed_actions=feed_rows + feed_rows[:1] * events
    )
    path = f"{data_dir}/feed_actions.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        # By default AQE coalesces partitions under 1 MB, which is all of them in this test.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with session_settings(spark, settings), recorded_tasks(spark, tmp_path) as tasks:
        actual_df = event_log_quality(spark, data_dir, output=output)
    assert max(max(task.rows_shuffled, task.rows_fetched) for task in tasks) <= 2_000
    assert_rows_equal(actual_df, query_duckdb(data_dir, ingest_sql.EVENT_LOG_QUALITY))


def test_duplicate_detection_is_null_safe_and_scoped_to_each_log(
    spark, tmp_path, output
):
    noon = "2023-10-19 12:00"
    null_fields = {"action": None, "exp_group": None, "os": None}
    feed_rows = [view(1, noon, post_id=post, **null_fields) for post in (7, None, None)]
    feed_rows.append(view(1, noon, post_id=7, loaded_at="2023-10-20", **null_fields))
    message_rows = [message(1, receiver, noon, os=None) for receiver in (7, None)]
    message_rows.append(
        message(1, 7, noon, os=None, source="", loaded_at="2023-10-19 11:00")
    )
    data_dir = write_inputs(
        tmp_path / "inputs", feed_actions=feed_rows, message_actions=message_rows
    )
    assert collect_sorted_tuples(
        event_log_quality(spark, data_dir, output=output).drop("event_date")
    ) == [
        ("feed", 4, 2, 2, 4, 0, 4, 0, 1),
        ("messenger", 3, 0, 1, 3, 1, 0, 1, 0),
    ]
