"""Tests comparing entry point output with hand-calculated results on three small synthetic datasets."""

from __future__ import annotations

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from feedlens.periods import QUARTER_HOUR, Period
from feedlens.plans.catalog import ENTRY_POINTS
from tests.support import (
    to_datetime,
    day,
    like,
    message,
    collect_sorted_tuples,
    view,
    write_inputs,
)

ORGANIC_PROFILE = {"source": "organic", "os": "Android"}

# Users 1 and 3 were acquired through ads, user 2 is organic, and user 4 only sends messages.
# 2023-10-02 is a Monday.
MULTI_WEEK_INPUTS = {
    "feed_actions": [
        *[view(1, "2023-10-02 10:00")] * 2,
        like(1, "2023-10-02 10:05"),
        view(1, "2023-10-03 10:00", post_id=2),
        view(1, "2023-10-11 10:00"),
        view(1, "2023-10-12 10:00"),
        view(
            2, "2023-10-02 10:10", post_id=2, loaded_at="2023-10-03", **ORGANIC_PROFILE
        ),
        view(2, "2023-10-11 09:00", **ORGANIC_PROFILE),
        view(2, "2023-10-13 08:00", **ORGANIC_PROFILE),
        view(3, "2023-09-20 12:00"),
        view(3, "2023-10-02 12:00", post_id=2),
    ],
    "message_actions": [
        *[message(1, 2, "2023-10-02 10:01")] * 2,
        message(4, 1, "2023-10-02 10:20"),
        message(4, None, "2023-10-03 07:00", source=None),
        message(4, None, "2023-10-03 07:30"),
        message(4, None, "2023-10-03 08:00:01"),
    ],
}

# User 1 views a post in each of ten 15-minute windows. User 2 is active only in the last two.
BURST_INPUTS = {
    "feed_actions": [
        *[view(1, to_datetime("2023-10-20") + n * QUARTER_HOUR) for n in range(10)],
        *[
            view(2, to_datetime("2023-10-20") + n * QUARTER_HOUR, **ORGANIC_PROFILE)
            for n in (8, 9)
        ],
    ]
}

# One (experiment group, day of September, like count) tuple per user. Each user has four views.
EXPERIMENT_USERS = [
    (1, 28, 0),
    (1, 28, 2),
    (2, 28, 2),
    (2, 29, 4),
    (3, 28, 2),
    (3, 28, 4),
]
EXPERIMENT_INPUTS = {
    "feed_actions": [
        make_event(user, f"2023-09-{day_of_month}", exp_group=group)
        for user, (group, day_of_month, likes) in enumerate(EXPERIMENT_USERS)
        for make_event in [view] * 4 + [like] * likes
    ],
    "experiments": [
        {"experiment_id": experiment_id, "control_group": 1, "treatment_group": 2}
        | {"start_date": date(2023, 9, start_day), "end_date": date(2023, 9, end_day)}
        for experiment_id, start_day, end_day in [(1, 28, 29), (2, 28, 28), (3, 30, 30)]
    ],
}
# t-statistic and p-value for CTRs [0, 0.5] vs. [0.5, 1], with two degrees of freedom.
T, P = -math.sqrt(2), 1 - math.sqrt(0.5)
MIN_DETECTABLE_EFFECT = 2.801585 * math.sqrt(8 / 3)

NIGHT_WINDOW = {"since": day("2023-10-20"), "now": to_datetime("2023-10-20 02:30")}
JOB_SETTINGS = defaultdict(
    dict,
    kpi_today={"now": to_datetime("2023-10-02 10:30")},
    silent_periods={"since": day("2023-10-02"), "now": to_datetime("2023-10-02 13:00")},
    metric_weekly_profile={"since": day("2023-10-02")},
    aa_daily_uniformity={"period": Period(last=day("2023-09-29")), "groups": (1, 3)},
    **dict.fromkeys(
        ["alert_incidents", "alert_threshold_sweep", "segment_alerts"], NIGHT_WINDOW
    ),
)

# Each entry point maps to (filter condition, columns to select, expected rows).
MULTI_WEEK_CASES = {
    "kpi_history": (
        "period_start IN ('2023-10-01', '2023-10-02')",
        "grain feed_users messenger_users app_users views likes messages ctr",
        [
            ("day", 3, 2, 4, 4, 1, 3, 1 / 4),
            ("month", 3, 2, 4, 9, 1, 3, 1 / 9),
            ("week", 3, 2, 4, 5, 1, 3, 1 / 5),
        ],
    ),
    "kpi_today": (
        "hour(ts) = 10",
        "users views messages users_so_far views_so_far messages_so_far ctr_so_far",
        [(1, 0, 1, 3, 3, 3, 1 / 3), (2, 3, 2, 2, 3, 2, 1 / 3)],
    ),
    "kpi_by_segment": (
        "date = '2023-10-02' AND sliced_by IN ('total', 'os')",
        "os dau views likes ctr",
        [("Android", 1, 1, 0, 0), ("all", 3, 4, 1, 1 / 4), ("iOS", 2, 3, 1, 1 / 3)],
    ),
    "top_posts_daily": (
        "date = '2023-10-02'",
        "position post_id views likes reach ctr",
        [(1, 1, 2, 1, 1, 0.5), (2, 2, 2, 0, 2, 0)],
    ),
    "rolling_active_users": (
        "date IN ('2023-10-09', '2023-10-10', '2023-10-12')",
        "dau wau mau stickiness",
        [(0, 0, 4, 0), (0, 2, 4, 0), (1, 2, 4, 0.25)],
    ),
    "weekly_audience_flow": (
        "week_start > '2023-09-18'",
        "week_start new_users retained_users returned_users gone_users",
        [
            ("2023-09-25", 0, 0, 0, 1),
            ("2023-10-02", 2, 0, 1, 0),
            ("2023-10-09", 0, 2, 0, 1),
        ],
    ),
    "audience_overlap_daily": (
        "date IN ('2023-10-02', '2023-10-03')",
        "both_users feed_only messenger_only total_users",
        [(0, 1, 1, 2), (1, 2, 1, 4)],
    ),
    "feed_only_users": (
        "true",
        "user_id first_date last_date active_days views messages_received",
        [
            (2, "2023-10-02", "2023-10-13", 3, 3, 2),
            (3, "2023-09-20", "2023-10-02", 2, 2, 0),
        ],
    ),
    "audience_drop_segments": (
        "dimension = 'os'",
        "dimension_value dau baseline_dau lost_users vanished_users loss_rank",
        [("Android", 0, 1 / 7, 1 / 7, 1, 1), ("iOS", 1, 1 / 7, -6 / 7, 0, 5)],
    ),
    "audience_drop_users": (
        "true",
        "user_id prior_days last_seen os next_seen",
        [(2, 1, "2023-10-11 09:00:00", "Android", "2023-10-13 08:00:00")],
    ),
    "retention_matrix": (
        "true",
        "source cohort_size day_0 day_1 day_12",
        [("ads", 1, 1, None, 1), ("ads", 1, 1, 1, None), ("organic", 1, 1, None, None)],
    ),
    "retention_weekday_profile": (
        "true",
        "source weekday cohorts new_users returned_users next_day_retention",
        [("ads", 1, 1, 1, 1, 1), ("ads", 3, 1, 1, 0, 0), ("organic", 1, 1, 1, 0, 0)],
    ),
    "retention_curves": (
        "day_offset = 1",
        "ads_users ads_active organic_users organic_active z p_value",
        [(2, 1, 1, 0, math.sqrt(3) / 2, math.erfc(math.sqrt(3 / 8)))],
    ),
    "new_users_daily": (
        "date = '2023-10-02'",
        "source dau new_users returning_users",
        [("ads", 2, 1, 1), ("organic", 1, 1, 0)],
    ),
    "user_message_daily": (
        "true",
        "user_id messages_sent users_sent messages_received users_received",
        [(1, 2, 1, 1, 1), (2, 0, 0, 2, 1), (4, 0, 0, 0, 0), (4, 1, 1, 0, 0)],
    ),
    "user_sessions": (
        "user_id = 4 AND day(start_ts) = 3",
        "end_ts source events",
        [("2023-10-03 07:30:00", "ads", 2), ("2023-10-03 08:00:01", "ads", 1)],
    ),
    "event_log_quality": (
        "row_count > 2",
        "service row_count repeated_rows missing_target odd_source late_rows",
        [
            ("feed", 5, 1, 0, 0, 1),
            ("messenger", 3, 0, 3, 1, 0),
            ("messenger", 3, 1, 0, 0, 0),
        ],
    ),
    "feed_log_compaction": (
        "user_id = 1 AND event_date = '2023-10-02'",
        "action copies",
        [("like", 1), ("view", 2)],
    ),
    "late_arrival_audit": (
        "rows_seen < rows_final",
        "ts rows_seen users_seen rows_final users_final max_delay_seconds",
        [("2023-10-02 10:00:00", 3, 1, 4, 2, (13 * 60 + 50) * 60)],
    ),
    "same_slot_yesterday": (
        "day(ts) = 3 AND value_yesterday >= 1",
        "metric value value_yesterday deviation alert",
        [
            ("likes", 0, 1, 1, True),
            ("users", 1, 2, 0.5, False),
            ("views", 1, 3, 2 / 3, True),
        ],
    ),
    "silent_periods": (
        "true",
        "service buckets",
        [("feed", 3), ("feed", 7), ("feed", 40), ("messenger", 10), ("messenger", 40)],
    ),
    "metric_weekly_profile": (
        "metric = 'views' AND weekday = 1 AND hm = '10:00'",
        "buckets q25 q50 q75",
        [(3, 0, 0, 1.5)],
    ),
}
BURST_CASES = {
    "alert_incidents": (
        "true",
        "start_ts end_ts alerts metrics max_deviation",
        [("2023-10-20 02:00:00", "2023-10-20 02:30:00", 4, "users,views", 1)],
    ),
    "alert_threshold_sweep": (
        "metric = 'views' AND a = 4",
        "n judged alerts",
        [(5, 5, 2), (9, 1, 1), (17, 0, 0)],
    ),
    "segment_alerts": (
        "dimension IN ('age', 'os') AND minute(ts) = 15",
        "dimension_value ts value bottom top",
        [
            ("20", "2023-10-20 02:15:00", 2, 1, 1),
            ("Android", "2023-10-20 02:15:00", 1, 0, 0),
        ],
    ),
}
EXPERIMENT_CASES = {
    "experiments_linearized": (
        "experiment_id = 1",
        "n_control n_treatment ctr_control ctr_treatment t p_value",
        [(2, 2, 0.25, 0.75, T, P)],
    ),
    "experiment_daily_progress": (
        "experiment_id = 1",
        "n_control n_treatment mean_control mean_treatment t p_value",
        [(2, 1, 0.25, 0.5, None, None), (2, 2, 0.25, 0.75, T, P)],
    ),
    "split_balance_check": (
        "experiment_id = 2",
        "control_users treatment_users crossover_users chi_square p_value unbalanced",
        [(2, 1, 0, 1 / 3, math.erfc(math.sqrt(1 / 6)), False)],
    ),
    "experiments_bucket_tests": (
        "experiment_id = 1",
        "test n_control n_treatment statistic",
        [("mann_whitney", 2, 2, 0.5), ("welch", 2, 2, T)],
    ),
    "aa_daily_uniformity": ("true", "tests false_positive_pct ks_d", [(1, 0, 1 - P)]),
    "experiment_segment_effects": (
        "dimension = 'os'",
        "dimension_value n_control n_treatment mean_control mean_treatment t p_value",
        [("iOS", 2, 2, 0.25, 0.75, T, P)],
    ),
    "experiment_power_plan": (
        "experiment_id = 3 AND metric = 'likes'",
        "baseline_start mean detectable_change users_needed",
        [
            (
                "2023-09-23",
                2,
                MIN_DETECTABLE_EFFECT,
                2 * (MIN_DETECTABLE_EFFECT / 0.1) ** 2,
            )
        ],
    ),
}
CASES = MULTI_WEEK_CASES | BURST_CASES | EXPERIMENT_CASES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_case(name, data_dir):
        condition, columns, _ = CASES[name]
        result_df = ENTRY_POINTS[name](spark, data_dir, **JOB_SETTINGS[name]).filter(
            condition
        )
        return collect_sorted_tuples(result_df, *columns.split())

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for tables, cases in (
            (MULTI_WEEK_INPUTS, MULTI_WEEK_CASES),
            (BURST_INPUTS, BURST_CASES),
            (EXPERIMENT_INPUTS, EXPERIMENT_CASES),
        ):
            data_dir = write_inputs(tmp_path_factory.mktemp("worked"), **tables)
            futures |= {name: pool.submit(run_case, name, data_dir) for name in cases}
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_result_matches_hand_calculated_values(results, name):
    actual = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in results[name].result()
    ]
    assert actual == [pytest.approx(row) for row in CASES[name][2]]
