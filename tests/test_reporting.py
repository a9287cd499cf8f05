from __future__ import annotations

from pathlib import Path

import pytest

from feedlens.jobs import reporting
from feedlens.periods import QUARTER_HOUR, Period
from feedlens.plans import drills, experiments
from feedlens.plans.reports_sql import DELIVERED_CHARTS
from feedlens.sources.outbox import Outbox
from feedlens.sources.tables import AppendOnlyTable
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    to_datetime,
    day,
    query_duckdb,
    make_events_df,
    make_feed_df,
    like,
    message,
    make_messages_df,
    stop_at,
    collect_sorted_tuples,
    view,
)

RUN_DATE = day("2023-10-20")


def read_published_messages(spark, output, kind):
    return [
        row[-1]
        for row in collect_sorted_tuples(
            Outbox(spark, output).read(kind), "period", "message"
        )
    ]


def read_chart(spark, output, kind):
    return spark.read.parquet(
        f"{output}/{Outbox(spark, output).read(kind).first().chart}"
    )


def make_steady_feed(bucket_count):
    start = to_datetime("2023-10-20 10:00")
    return [
        view(1, start + n * QUARTER_HOUR)
        for n in range(bucket_count)
        for _ in range(16)
    ]


def test_feed_report_is_published_once_with_chart(spark, output):
    rows = [view(1, "2023-10-19 10:00")] * 1200 + [like(2, "2023-10-19 23:59:59")] * 150
    feed_df = make_feed_df(spark, [*rows, view(3, "2023-10-13"), view(3, "2023-10-20")])
    for _ in range(2):
        reporting.publish_feed_report(feed_df, output, RUN_DATE)
    assert read_published_messages(spark, output, reporting.FEED_REPORT) == [
        "Feed report for 2023-10-19\nDAU: 2\nViews: 1,200\nLikes: 150\nCTR: 0.12"
    ]
    chart_df = read_chart(spark, output, reporting.FEED_REPORT).filter("metric = 'ctr'")
    expected_points = [
        (to_datetime("2023-10-13"), 10, 0),
        (to_datetime("2023-10-19"), 10, 0.125),
    ]
    assert collect_sorted_tuples(chart_df, "ts", "month", "value") == expected_points


def test_backfill_adds_only_missing_reports(spark, output):
    initial_df = make_feed_df(spark, [view(1, "2023-10-18")])
    reporting.publish_feed_report(initial_df, output, day("2023-10-19"))
    updated_df = make_feed_df(
        spark, [view(user, f"2023-10-{n}") for user in (1, 2) for n in (18, 19)]
    )
    for _ in range(2):
        reporting.backfill_feed_reports(updated_df, output, Period.before(RUN_DATE, 3))
    reports = read_published_messages(spark, output, reporting.FEED_REPORT)
    assert [report.splitlines()[1] for report in reports] == [
        "DAU: 0",
        "DAU: 1",
        "DAU: 2",
    ]


def test_app_report_lists_dau_per_service_and_five_metric_changes(spark, output):
    previous_ts = "2023-10-17 09:00"
    latest_ts = "2023-10-19 09:00"
    feed_rows = [
        view(1, previous_ts),
        view(1, previous_ts),
        view(1, previous_ts),
        like(1, previous_ts),
    ]
    feed_rows += [view(1, latest_ts), view(2, latest_ts, post_id=2), like(2, latest_ts)]
    log_dfs = make_feed_df(spark, feed_rows), make_messages_df(
        spark, [message(1, 2, previous_ts)]
    )
    for _ in range(2):
        reporting.publish_app_report(*log_dfs, output, RUN_DATE)
    (report,) = read_published_messages(spark, output, reporting.APP_REPORT)
    assert [line for line in report.splitlines() if line.startswith("-")] == [
        "- feed, 2023-10-19: 2",
        "- messenger, 2023-10-17: 1",
        "- views: -33.33%",
        "- likes: +0.00%",
        "- posts: +100.00%",
        "- CTR: +50.02%",
        "- sent messages: n/a",
    ]


def test_alert_is_published_once_and_retries_preserve_chart(spark, output):
    events_df = make_events_df(
        spark, [*make_steady_feed(8), view(1, "2023-10-20 11:59:59")]
    )
    with stop_at(AppendOnlyTable, "append"), pytest.raises(SimulatedCrash):
        reporting.check_metrics(events_df, output, to_datetime("2023-10-20 12:00"))
    for now in ("2023-10-20 12:00", "2023-10-20 12:07"):
        reporting.check_metrics(events_df, output, to_datetime(now))
    no_spike_df = events_df.union(make_events_df(spark, make_steady_feed(7)[::16]))
    assert (
        reporting.check_metrics(no_spike_df, output, to_datetime(now))
        .filter("alert")
        .isEmpty()
    )
    assert read_published_messages(spark, output, reporting.ALERT) == [
        "Alert: feed views at 2023-10-20 11:45\nValue: 17\n"
        "Deviation from the previous quarter-hour: 6.2%"
    ]
    chart_points = collect_sorted_tuples(
        read_chart(spark, output, reporting.ALERT), "metric", "value"
    )
    assert chart_points == [("views", 16)] * 7 + [("views", 17)]


def test_restarted_delivery_appends_only_new_messages(spark, output):
    feed_df = make_feed_df(spark, [view(1, "2023-10-19")])
    outbox = Outbox(spark, output)
    reporting.publish_feed_report(feed_df, output, day("2023-10-19"))
    outbox.deliver(f"{output}/sent")
    initial_files = set(Path(output, "sent").rglob("*.parquet"))
    reporting.publish_feed_report(feed_df, output, RUN_DATE)
    delivered_rows = collect_sorted_tuples(
        outbox.deliver(f"{output}/sent"), "period", "points"
    )
    assert [len(points) for _, points in delivered_rows] == [0, 4]
    assert initial_files < set(Path(output, "sent").rglob("*.parquet"))


def test_retried_delivery_sends_originally_published_charts(spark, sample_dir):
    delivered_df = drills.retried_delivery(spark, sample_dir)
    assert_rows_equal(
        delivered_df.drop("message"), query_duckdb(sample_dir, DELIVERED_CHARTS)
    )


def test_total_outage_alerts_only_with_fill_gaps(spark, output):
    events_df = make_events_df(spark, make_steady_feed(8))
    now = to_datetime("2023-10-20 12:15")
    assert reporting.check_metrics(events_df, output, now).filter("alert").isEmpty()
    actual_df = reporting.check_metrics(events_df, output, now, fill_gaps=True)
    assert collect_sorted_tuples(actual_df.filter("alert"), "metric", "value") == [
        ("users", 0),
        ("views", 0),
    ]


def test_app_report_compares_last_two_active_days(spark, output):
    feed_rows = [
        view(1, f"2023-10-{day_of_month} 12:00") for day_of_month in range(10, 20)
    ]
    dates = ["08-31", "09-03", "09-03", "10-12"]
    message_rows = [message(1, 2, f"2023-{date} 12:00") for date in dates]
    changes_df = reporting.publish_app_report(
        make_feed_df(spark, feed_rows),
        make_messages_df(spark, message_rows),
        output,
        to_datetime("2023-10-20 11:00").date(),
    )
    count_changes_df = changes_df.filter("metric IN ('messages_sent', 'views')")
    actual_df = count_changes_df.selectExpr(
        "metric", "string(date)", "string(prev_date)", "change_pct"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("messages_sent", "2023-10-12", "2023-09-03", -50.0),
        ("views", "2023-10-19", "2023-10-18", 0.0),
    ]
