from __future__ import annotations

from fractions import Fraction

import pytest

from feedlens.functions.measures import ATTRIBUTES
from feedlens.operators import audience_drop, retention
from feedlens.periods import Period
from feedlens.plans.defaults import DROP_DAY
from feedlens.plans.retention import audience_drop_drilldown
from tests.support import day, make_feed_df, collect_sorted_tuples, view


def visits(spark, days_by_user):
    rows = [
        view(user, f"2023-10-{n:02}")
        for user, days in days_by_user.items()
        for n in days
    ]
    return make_feed_df(spark, rows)


def test_cohorts_exclude_existing_users_and_empty_cells(spark):
    feed_df = visits(spark, {1: [11, 12, 14], 2: [11, 12], 3: [11], 4: [1, 12]})
    cells_df = retention.cohort_cells(
        feed_df, Period(day("2023-10-10"), day("2023-10-20"))
    )
    assert collect_sorted_tuples(cells_df, "date", "cohort_size", "retention_rate") == [
        (day("2023-10-11"), 3, 1.0),
        (day("2023-10-12"), 3, 0.667),
        (day("2023-10-14"), 3, 0.333),
    ]


def test_supports_lookback_longer_than_64_days(spark):
    feed_df = make_feed_df(
        spark, [view(1, "2023-01-05"), view(1, "2023-10-01"), view(2, "2023-01-05")]
    )
    cells_df = retention.cohort_cells(feed_df, Period.lookback(day("2023-10-20"), 365))
    assert collect_sorted_tuples(cells_df, "date", "active_users") == [
        (day("2023-01-05"), 2),
        (day("2023-10-01"), 1),
    ]


def test_campaign_is_the_earliest_of_the_largest_cohorts(spark):
    feed_df = visits(spark, {1: [1, 2], 2: [2, 3], 3: [2], 4: [3], 5: [3]})
    result_df = retention.compare_campaign_retention(
        feed_df, Period(day("2023-10-01"), day("2023-10-03"))
    )
    assert collect_sorted_tuples(result_df) == [
        (0, day("2023-10-02"), 2, 2, 3, 3, 1.0, 1.0),
        (1, day("2023-10-02"), 2, 1, 1, 1, 0.5, 1.0),
    ]


def reference_drill_down(rows):
    def count_user_days(rows):
        user_days = {(row["date"], row["user_id"]) for row in rows}
        drop_day_users = sum(date == DROP_DAY for date, _ in user_days)
        return len(user_days) - drop_day_users, drop_day_users

    def get_label(row, dimension):
        return "unknown" if row[dimension] is None else str(row[dimension])

    steps, remaining_dimensions = [], list(ATTRIBUTES)
    while remaining_dimensions and count_user_days(rows)[0]:
        rate = Fraction(*reversed(count_user_days(rows)))
        candidates = []
        for dimension, value in {
            (name, get_label(row, name))
            for name in remaining_dimensions
            for row in rows
        }:
            segment_rows = [row for row in rows if get_label(row, dimension) == value]
            prior_user_days, users = count_user_days(segment_rows)
            candidates.append(
                (
                    users - prior_user_days * rate,
                    dimension,
                    value,
                    prior_user_days,
                    users,
                    segment_rows,
                )
            )
        residual, dimension, value, prior_user_days, users, rows = min(candidates)
        if residual >= 0:
            break
        steps.append(
            (
                len(steps) + 1,
                dimension,
                value,
                prior_user_days,
                users,
                pytest.approx(float(-residual)),
            )
        )
        remaining_dimensions.remove(dimension)
    return steps


def test_drill_down_stops_at_segment_with_injected_drop(spark):
    rows = [
        view(user, f"2023-10-{n:02}", os=os, gender=gender)
        for user in range(40)
        for os, gender in [(["iOS", "Android"][user % 2], user // 2 % 2)]
        for n in range(5, 12 if (os, gender) == ("iOS", 1) else 13)
    ]
    result_df = audience_drop.drill_down(make_feed_df(spark, rows), DROP_DAY)
    assert collect_sorted_tuples(result_df) == [
        (1, "gender", "1", 140, 10, 5.0),
        (2, "os", "iOS", 70, 0, 5.0),
    ]
