from __future__ import annotations

import pytest

from feedlens.operators import experiments
from feedlens.operators.experiments import Arms
from feedlens.plans.catalog import ENTRY_POINTS
from feedlens.plans.experiments import experiment_units
from feedlens.plans.experiments_sql import EXPERIMENT_UNITS
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def units(spark):
    user_metrics = [(1, 1, 1, 4), (1, 2, 2, 5), (2, 3, 3, 6), (2, 4, 0, 2)]
    rows = [(*row, row[2] / row[3]) for row in user_metrics]
    schema = "exp_group int, user_id bigint, likes bigint, views bigint, ctr double"
    return make_df(spark, schema, rows)


def collect_values_by_user(df, column):
    return [value for _, value in collect_sorted_tuples(df, "user_id", column)]


def test_smoothing_uses_each_users_own_group(units):
    actual = collect_values_by_user(
        experiments.smooth_ctr(units, [1, 2]), "smoothed_ctr"
    )
    assert actual == pytest.approx([0.296296, 0.366667, 0.443182, 0.267857], abs=1e-6)


def test_linearization_uses_rounded_control_ctr(units):
    actual = collect_values_by_user(
        experiments.linearize_likes(units, [Arms(1, 2)]), "linearized_likes"
    )
    assert actual == [-0.32, 0.35, 1.02, -0.66]


def test_unrounded_control_values_sum_to_zero(units):
    actual = collect_values_by_user(
        experiments.linearize_likes(units, [Arms(1, 2)], digits=None),
        "linearized_likes",
    )
    assert sum(actual[:2]) == pytest.approx(0)


def test_linearization_returns_null_without_control_group(units):
    assert collect_values_by_user(
        experiments.linearize_likes(units, [Arms(9, 2)]), "linearized_likes"
    ) == [None, None]
