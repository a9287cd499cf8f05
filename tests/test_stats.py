from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import stats
from feedlens.operators.histograms import histogram
from feedlens.operators.ranks import quantile, with_running_totals
from tests.support import assert_rows_equal, make_df, collect_sorted_tuples


def make_samples_df(spark, **samples_by_test):
    rows = [
        (name, side, value)
        for name, samples in samples_by_test.items()
        for side, values in zip(stats.SIDES, samples)
        for value in values
    ]
    return make_df(spark, "test string, side string, value double", rows)


def collect_by_test(results_df):
    return {row.test: row for row in results_df.collect()}


def test_welch_and_mann_whitney_match_worked_example(spark):
    a, b = [1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10]
    df = make_samples_df(spark, plain=(a, b), swapped=(b, a))
    welch = collect_by_test(stats.welch(df, ["test"]))
    mann_whitney = collect_by_test(stats.mann_whitney(df, ["test"]))
    for name, sign, u in (("plain", 1, 5), ("swapped", -1, 20)):
        t_test, u_test = welch[name], mann_whitney[name]
        expected = [-1.897367 * sign, 5.882353, 0.107531]
        assert [t_test.t, t_test.dof, t_test.p_value] == pytest.approx(
            expected, abs=1e-6
        )
        expected = [u, 7 / (25 / 12 * (11 - 12 / 90)) ** 0.5, 0.141238]
        assert [u_test.u, u_test.z, u_test.p_value] == pytest.approx(expected, abs=1e-6)


def test_undefined_statistics_are_null_for_degenerate_samples(spark):
    df = make_samples_df(
        spark,
        constant=([0.1] * 77, [0.7] * 91),
        single=([1], [1, 2, 3]),
        one_sided=([], [1, 2]),
        all_tied=([3, 3], [3, 3, 3]),
    ).repartition(7)
    assert {
        (row.t, row.dof, row.p_value) for row in stats.welch(df, ["test"]).collect()
    } == {(None, None, None)}
    mann_whitney = collect_by_test(stats.mann_whitney(df, ["test"]))
    assert {name: row.u for name, row in mann_whitney.items()} == {
        "constant": 0,
        "single": 0.5,
        "one_sided": None,
        "all_tied": None,
    }
    assert mann_whitney["all_tied"].p_value is None


@pytest.mark.usefixtures("many_tasks")
def test_ranks_are_exact_across_range_partitions(spark):
    rng = random.Random(3)
    a = [rng.choice([0, rng.randint(-50, 400)]) for _ in range(700)]
    b = [rng.randint(0, 450) for _ in range(500)]
    df = make_samples_df(spark, wide=(a, b), unnamed=(b, a))
    df = df.withColumn("test", F.nullif("test", F.lit("unnamed")))
    result_df = stats.mann_whitney(df, ["test"])
    assert collect_by_test(result_df)["wide"].u == sum(
        (x > y) + (x == y) / 2 for x in a for y in b
    )
    assert_rows_equal(result_df, stats.mann_whitney(df, ["test"], bounded=True))


@pytest.mark.usefixtures("many_tasks")
def test_quantiles_and_automatic_bins_match_numpy(spark):
    values = np.random.default_rng(0).gamma(2, 1, 999)
    df = make_samples_df(spark, only=(values.tolist(), []))
    totals_df = with_running_totals(
        df.groupBy("test", "value").count(), ["test"], "value", ["count"]
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    quantiles = totals_df.agg(
        *[quantile("value", "count", probability) for probability in probabilities]
    ).first()
    assert list(quantiles) == pytest.approx(np.quantile(values, probabilities))

    counts, edges = np.histogram(values, "fd")
    bins = collect_sorted_tuples(
        histogram(df, ["test"], keep_empty=True), "bin_low", "count"
    )
    assert [count for _, count in bins] == counts.tolist()
    assert [low for low, _ in bins] == pytest.approx(edges[:-1])


def test_last_bin_includes_upper_edge_and_constant_values_use_one_bin(spark):
    df = make_samples_df(spark, steps=([0, 1, 2, 3, 4, None], []), flat=([7, 7], []))
    assert collect_sorted_tuples(histogram(df, ["test"], bins=2, keep_empty=True)) == [
        ("flat", 0, 7, 7, 2),
        ("steps", 0, 0, 2, 2),
        ("steps", 1, 2, 4, 3),
    ]


def test_merging_partial_moments_is_numerically_stable(spark):
    rng = random.Random(1)
    df = make_samples_df(
        spark, far=[[1e5 + rng.random() for _ in range(300)] for _ in stats.SIDES]
    )
    partial_moments_df = df.groupBy("test", "side", F.hash("value") % 5).agg(
        *stats.partial_moment_aggs()
    )
    assert_rows_equal(
        stats.merge_side_moments(partial_moments_df, ["test"]),
        stats.compute_side_moments(df, ["test"]),
    )


def test_p_value_uniformity_check(spark):
    p_values = {
        "a": [0.1, 0.4, 0.7, None],
        "b": [0.01, 0.05, 0.2, 0.9],
        "c": [0.01] * 30,
    }
    rows = [(name, p) for name, values in p_values.items() for p in values]
    results = collect_by_test(
        stats.check_p_value_uniformity(
            make_df(spark, "test string, p_value double", rows), ["test"]
        )
    )
    assert (results["a"].tests, results["a"].ks_d) == (3, pytest.approx(0.3))
    assert results["b"].false_positive_pct == 50
    assert (results["a"].uniform_rejected, results["c"].uniform_rejected) == (
        False,
        True,
    )
