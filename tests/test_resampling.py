"""Validate the resampling operators against theoretical results and NumPy simulations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from feedlens.operators import resampling, stats
from feedlens.plans import experiments
from feedlens.plans.experiments_sql import AA_UNITS, AB_UNITS, EXPERIMENT_UNITS
from tests.support import (
    assert_rows_equal,
    query_duckdb,
    make_df,
    collect_sorted_tuples,
)


def table(data_dir, sql):
    return pd.DataFrame(query_duckdb(data_dir, sql))


def get_viewers_by_group(data_dir):
    return table(data_dir, f"FROM {AA_UNITS} WHERE views > 0").groupby("exp_group")


def make_two_sample_df(spark, control, treatment):
    rows = [
        (1, side, x)
        for side, values in zip(stats.SIDES, (control, treatment))
        for x in values
    ]
    return make_df(spark, "test int, side string, value double", rows)


def subsamples(df, replicates, max_sample_size):
    sizes_df = resampling.compute_sample_sizes(
        df, df.select("test").distinct(), max_sample_size
    )
    return resampling.run_subsample_tests(df, ["test"], sizes_df, replicates)


def test_sample_depends_on_seed_but_not_row_order(spark):
    users_df = make_df(
        spark, "arm int, user_id bigint", [(n % 2, n) for n in range(200)]
    )
    baseline = collect_sorted_tuples(resampling.sample_users(users_df, ["arm"], 10))
    assert (
        collect_sorted_tuples(
            resampling.sample_users(users_df.repartition(5), ["arm"], 10)
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(resampling.sample_users(users_df, ["arm"], 10, seed=1))
        != baseline
    )


@pytest.mark.usefixtures("many_tasks")
def test_subsamples_do_not_depend_on_block_size_or_partitioning(spark, monkeypatch):
    df = make_two_sample_df(
        spark, *np.random.default_rng(0).integers(0, 60, (2, 300)).tolist()
    )
    baseline = subsamples(df, 50, 20).collect()
    monkeypatch.setattr(resampling, "VALUES_PER_BLOCK", 7)
    assert_rows_equal(
        subsamples(df.repartition(3), 50, 20), [row.asDict() for row in baseline]
    )


def test_subsamples_are_empty_with_too_few_users(spark):
    assert subsamples(
        make_two_sample_df(spark, [1, 2, 3], [1, 2, 3, 4, 5]), 10, 500
    ).isEmpty()


@pytest.mark.parametrize(("shift", "fair"), [(0, True), (0.2, False)])
def test_unbiased_split_has_five_percent_false_positive_rate(spark, shift, fair):
    values = np.random.default_rng(0).normal(size=10_000)
    df = make_two_sample_df(spark, values.tolist(), (values + shift).tolist())
    result = stats.check_p_value_uniformity(
        subsamples(df, 3000, 60), ["test"], bounded=True
    ).first()
    assert (3.8 < result.false_positive_pct < 6.2) == fair
    assert (result.ks_p > 0.001) == fair


def test_aa_split_check_matches_numpy_simulation(spark, large_dir, output):
    result = experiments.aa_split_check(spark, large_dir, output=output).first()
    rng = np.random.default_rng(1)
    groups = get_viewers_by_group(large_dir)
    a, b = (
        rng.permuted(np.tile(users_pdf.ctr, (10_000, 1)), axis=1)[:, :500]
        for _, users_pdf in groups
    )
    t_stats = (a.mean(1) - b.mean(1)) / np.sqrt(
        (a.var(1, ddof=1) + b.var(1, ddof=1)) / 500
    )
    p_values = np.sort([math.erfc(abs(t_stat) / math.sqrt(2)) for t_stat in t_stats])
    assert (result.n_a, result.n_b, result.sample_size) == (*groups.size(), 500)
    assert result.false_positive_pct == pytest.approx(
        100 * np.mean(p_values <= 0.05), abs=1.5
    )
    assert result.ks_d == pytest.approx(
        np.abs(p_values - np.linspace(0, 1, len(p_values))).max(), abs=0.025
    )
    assert spark.read.parquet(f"{output}/aa_pvalues").count() == 10_000
    for name, total in (
        ("aa_pvalue_histogram", 10_000),
        ("aa_ctr_histogram", groups.size().sum()),
    ):
        assert spark.read.parquet(f"{output}/{name}").toPandas()["count"].sum() == total


def test_bootstrap_standard_error_matches_delta_method(spark, large_dir):
    replicates_pdf = experiments.bootstrap_replicates(spark, large_dir).toPandas()
    assert sorted(replicates_pdf.replicate) == list(range(1, 2001))
    assert replicates_pdf.difference.equals(
        replicates_pdf.ctr_treatment - replicates_pdf.ctr_control
    )
    groups = table(large_dir, f"FROM {AB_UNITS}").groupby("exp_group")
    for side, (_, users_pdf) in zip(stats.SIDES, groups):
        ctr = users_pdf.likes.sum() / users_pdf.views.sum()
        std_error = (
            math.sqrt(((users_pdf.likes - ctr * users_pdf.views) ** 2).sum())
            / users_pdf.views.sum()
        )
        assert abs(replicates_pdf[f"ctr_{side}"].mean() - ctr) < 0.1 * std_error
        assert replicates_pdf[f"ctr_{side}"].std() == pytest.approx(std_error, rel=0.07)


def test_bootstrap_does_not_depend_on_partitioning(spark, request):
    rows = [(1, stats.SIDES[n % 2], n % 3, n % 11) for n in range(400)]
    units_df = make_df(spark, "test int, side string, likes bigint, views bigint", rows)
    tests_df = make_df(spark, "test int", [(1,)])
    baseline = collect_sorted_tuples(
        resampling.compute_bootstrap_replicates(units_df, tests_df, 40)
    )
    assert (
        collect_sorted_tuples(
            resampling.compute_bootstrap_replicates(units_df, tests_df, 40, seed=5)
        )
        != baseline
    )
    request.getfixturevalue("many_tasks")
    assert (
        collect_sorted_tuples(
            resampling.compute_bootstrap_replicates(
                units_df.repartition(5), tests_df, 40
            )
        )
        == baseline
    )
