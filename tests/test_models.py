"""Validate fitted models against brute-force implementations and held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from feedlens.operators import clusters, return_model
from feedlens.operators.mixture import fit_ctr_mixture
from feedlens.periods import Period
from feedlens.plans import alerts, experiments
from tests.support import day, make_feed_df, make_df, collect_sorted_tuples, view


def component_log_likelihoods(likes, views, weight_low, ctr_low, ctr_high):
    return [
        np.log(weight) + likes * np.log(rate) + (views - likes) * np.log1p(-rate)
        for weight, rate in ((weight_low, ctr_low), (1 - weight_low, ctr_high))
    ]


def assert_maximum_likelihood(fit, likes, views):
    """Check the fit's log-likelihood against reference EM (400 iterations, 40 random starts)."""
    params = np.random.default_rng(0).random((3, 40, 1)) ** 2
    for _ in range(400):
        a, b = component_log_likelihoods(likes, views, *params)
        reference_loglik = np.logaddexp(a, b)
        responsibilities = [
            np.exp(loglik - reference_loglik) + 1e-300 for loglik in (a, b)
        ]
        rates = [(resp @ likes) / (resp @ views) for resp in responsibilities]
        params = np.clip([responsibilities[0].mean(1), *rates], 1e-12, 1 - 1e-12)[
            ..., None
        ]
    fitted_loglik = np.logaddexp(
        *component_log_likelihoods(
            likes, views, fit.weight_low, fit.ctr_low, fit.ctr_high
        )
    )
    assert fit.users == len(views)
    assert fit.ctr_low <= fit.ctr_high
    assert fit.log_likelihood == pytest.approx(fitted_loglik.mean(), abs=1e-8)
    assert fit.log_likelihood > reference_loglik.mean(1).max() - 0.0005


def test_mixture_recovers_true_rates_and_handles_edge_cases(spark):
    rng = np.random.default_rng(4)
    views = rng.integers(5, 80, 1500)
    likes = rng.binomial(views, rng.choice([0.1, 0.3], len(views), p=[0.4, 0.6]))
    groups = [
        (likes, views),
        (np.append(likes[:200], 10**4), np.append(views[:200], 10**7)),
        (np.array([0, 0, 0]), np.array([1, 5, 9])),
        (np.array([0, 0, 4]), np.array([3, 7, 4])),
        (np.array([1]), np.array([1])),
    ]
    rows = [
        (n, int(a), int(b)) for n, group in enumerate(groups) for a, b in zip(*group)
    ]
    units_df = make_df(
        spark,
        "exp_group int, likes bigint, views bigint",
        [*rows, (0, 2, 1), (9, 0, 0)],
    )
    fits = sorted(fit_ctr_mixture(units_df).collect())
    assert fits[0][2:5] == pytest.approx([0.4, 0.1, 0.3], abs=0.03)
    for fit, group in zip(fits, groups, strict=True):
        assert_maximum_likelihood(fit, *group)
    assert sorted(fit_ctr_mixture(units_df.repartition(3)).collect()) == fits


def best_kmeans_inertia(points):
    """Return the lowest inertia from 20 randomly initialized k-means runs."""
    best_inertia = np.inf
    for seed in range(20):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 4, replace=False
        )
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(1))
                .mean()
                .to_numpy()
            )
        best_inertia = min(best_inertia, squared_distances.min(1).sum())
    return best_inertia


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    rows = [(1, 1, 0, 0)] * 500 + [
        (1, views, 0, 0) for views in (2, 3, 10**6)[: distinct - 1]
    ]
    usage_df = make_df(
        spark, ", ".join(f"{name} bigint" for name in clusters.USAGE), rows
    )
    labelled_rows = collect_sorted_tuples(
        clusters.with_cluster(usage_df, clusters.fit_centroids(usage_df)).distinct()
    )
    assert [row[-1] for row in labelled_rows] == list(range(distinct))


def roc_auc(scores, labels):
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(scores) - positive_count
    )


def test_return_model_falls_back_to_base_rate(spark):
    feed_df = make_feed_df(
        spark, [view(user, "2023-10-01 10:00", os=None) for user in (1, 2)]
    )
    features_df = return_model.build_first_day_features(
        feed_df, Period(day("2023-10-01"), day("2023-10-01"))
    )
    scores_df = return_model.score(features_df, return_model.train(features_df))
    assert (
        collect_sorted_tuples(scores_df, "probability") == [(pytest.approx(0.25),)] * 2
    )
