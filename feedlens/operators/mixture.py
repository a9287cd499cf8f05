"""Fit a mixture of low-CTR and high-CTR components to each experiment group.

A user's likes are binomial given their views, at one of two rates. The model is fitted by
expectation-maximization (Dempster, Laird and Rubin 1977). Plain EM gets stuck in local maxima and
needs hundreds of iterations when the rates are close, so each Spark aggregation advances searches
from many starting points at once, and each search tries several step lengths.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedlens.functions.numbers import safe_divide, sum_columns
from feedlens.operators.stats import ConvergenceError
from feedlens.session import materialize

START_QUANTILES = [0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0]
START_WEIGHTS = (0.03, 0.5, 0.97)
STEP_LENGTHS = (0, 0.5, 1, 2, 4, 8, 16, 32)
# A search has converged when its best step improves the mean log-likelihood by less than this.
TOLERANCE = 5e-6
MAX_ITERATIONS = 200
BOUNDARY_EPSILON = 1e-15

# The weight of the first component, followed by the two component rates.
MixtureParams = list[float]
# Maps each group to the (search ID, candidate parameters) pairs to evaluate.
CandidatesByGroup = dict[int, list[tuple[int, MixtureParams]]]
CANDIDATES_TYPE = "map<string, array<struct<search: int, guess: array<double>>>>"


def _logit(share: float) -> float:
    share = min(max(share, BOUNDARY_EPSILON), 1 - BOUNDARY_EPSILON)
    return math.log(share / (1 - share))


def _sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-min(max(log_odds, _logit(0)), _logit(1))))


def _extrapolate(
    previous: MixtureParams, current: MixtureParams, step_length: float
) -> MixtureParams:
    """Extrapolate past ``current`` in logit space, which keeps the parameters between 0 and 1."""
    logit_pairs = zip(map(_logit, previous), map(_logit, current))
    return [_sigmoid(new + step_length * (new - old)) for old, new in logit_pairs]


def _collect_group_summaries(counts_df: DataFrame) -> list[Row]:
    """Collect each group's total ``views`` and initial ``rates``, expressed as log-odds.

    The rates are quantiles plus the rate of the user with the most views, as one account may
    dominate the group. Rounding limits the percentile input to a few thousand distinct values.
    """
    log_odds = F.round(
        F.log((F.col("likes") + 0.5) / (F.col("views") - F.col("likes") + 0.5)), 2
    )
    quantiles = F.percentile(log_odds, START_QUANTILES, F.col("users"))
    rates = F.array_append(quantiles, F.max_by(log_odds, F.struct("views", "likes")))
    return (
        counts_df.groupBy("exp_group")
        .agg(*sum_columns("views"), rates.alias("rates"))
        .collect()
    )


def _build_initial_candidates(
    rate_logits: list[float],
) -> list[tuple[int, MixtureParams]]:
    rate_pairs = combinations_with_replacement(
        sorted(set(map(_sigmoid, rate_logits))), 2
    )
    return list(
        enumerate([weight, a, b] for a, b in rate_pairs for weight in START_WEIGHTS)
    )


def _make_em_step(
    counts_df: DataFrame, total_views: int
) -> Callable[[CandidatesByGroup], DataFrame]:
    """Build a function that computes each candidate's mean log-likelihood and EM update."""
    # Fixed-point sums are order-independent, so reruns are deterministic. No term exceeds 128
    # times its views, so the sums fit in 64 bits.
    scale = 2.0**55 / max(total_views, 1)

    def weighted_sum(value: Column) -> Column:
        return F.sum((value * F.col("users") * scale).cast("long")) / scale

    likes, views, log_joint_a, log_joint_b, log_marginal = map(
        F.col, ("likes", "views", "a", "b", "either")
    )
    weight, rate_a, rate_b = (F.col("guess")[index] for index in range(3))
    log_joint_exprs = {
        "a": F.log(weight) + likes * F.log(rate_a) + (views - likes) * F.log1p(-rate_a),
        "b": F.log1p(-weight)
        + likes * F.log(rate_b)
        + (views - likes) * F.log1p(-rate_b),
    }
    log_sum_exp = F.greatest(log_joint_a, log_joint_b) + F.log1p(
        F.exp(-F.abs(log_joint_a - log_joint_b))
    )
    posterior_a = F.exp(log_joint_a - log_marginal)
    posterior_b = F.exp(log_joint_b - log_marginal)
    updated_params = F.array(
        weighted_sum(posterior_a) / F.sum("users"),
        F.coalesce(
            safe_divide(
                weighted_sum(posterior_a * likes), weighted_sum(posterior_a * views)
            ),
            rate_a,
        ),
        F.coalesce(
            safe_divide(
                weighted_sum(posterior_b * likes), weighted_sum(posterior_b * views)
            ),
            rate_b,
        ),
    )
    aggs = [
        F.sum("users").alias("users"),
        (weighted_sum(log_marginal) / F.sum("users")).alias("log_likelihood"),
        updated_params.alias("improved"),
    ]

    def em_step(candidates: CandidatesByGroup) -> DataFrame:
        records_by_group = {
            group: [
                {"search": search_id, "guess": params}
                for search_id, params in group_candidates
            ]
            for group, group_candidates in candidates.items()
        }
        candidate_map = F.from_json(
            F.lit(json.dumps(records_by_group)), CANDIDATES_TYPE
        )
        exploded_df = counts_df.select(
            "*", F.inline(candidate_map[F.col("exp_group").cast("string")])
        )
        scored_df = exploded_df.withColumns(log_joint_exprs).withColumn(
            "either", log_sum_exp
        )
        return scored_df.groupBy("exp_group", "search", "guess").agg(*aggs)

    return em_step


def _result_sort_key(row: Row) -> tuple:
    return -row.log_likelihood, row.search, row.guess


def _advance_searches(
    results: list[Row], best_by_search: dict[int, Row]
) -> list[tuple[int, MixtureParams]]:
    """Update ``best_by_search`` in place and return the next candidates for unconverged searches."""
    iteration_best: dict[int, Row] = {}
    for result in sorted(results, key=_result_sort_key):
        iteration_best.setdefault(result.search, result)
    candidates = []
    for search_id, row in iteration_best.items():
        if search_id not in best_by_search:
            candidates.append((search_id, _extrapolate(row.improved, row.improved, 0)))
        elif row.log_likelihood - best_by_search[search_id].log_likelihood > TOLERANCE:
            next_params = [
                _extrapolate(best_by_search[search_id].improved, row.improved, n)
                for n in STEP_LENGTHS
            ]
            candidates += [(search_id, params) for params in next_params]
    best_by_search.update(iteration_best)
    return candidates


def fit_ctr_mixture(units_df: DataFrame) -> DataFrame:
    """Fit a two-component binomial mixture to each ``exp_group`` by maximum likelihood.

    The number of groups must be small. Units with no views, or with more likes than views, do not
    fit the model and are excluded. Raises ``ConvergenceError`` if any search fails to converge.
    """
    valid_df = units_df.filter(
        (F.col("views") > 0) & (F.col("likes") <= F.col("views"))
    )
    counts_df = valid_df.groupBy("exp_group", "likes", "views").agg(
        F.count("*").alias("users")
    )
    counts_df = materialize(
        counts_df.repartition(units_df.sparkSession.sparkContext.defaultParallelism)
    )

    group_summaries = _collect_group_summaries(counts_df)
    em_step = _make_em_step(counts_df, sum(group.views for group in group_summaries))
    candidates = {
        group.exp_group: _build_initial_candidates(group.rates)
        for group in group_summaries
    }
    searches: dict[int, dict[int, Row]] = {group: {} for group in candidates}
    for _ in range(MAX_ITERATIONS):
        if not candidates:
            break
        results = em_step(candidates).collect()
        group_results = {
            group: [row for row in results if row.exp_group == group]
            for group in candidates
        }
        next_candidates = {
            group: _advance_searches(rows, searches[group])
            for group, rows in group_results.items()
        }
        candidates = {
            group: pending for group, pending in next_candidates.items() if pending
        }
    if candidates:
        raise ConvergenceError(
            f"Groups {sorted(candidates)} still improved after {MAX_ITERATIONS} passes"
        )

    best_fits = {
        group: [(0, min(fits.values(), key=_result_sort_key).guess)]
        for group, fits in searches.items()
    }
    weight, rate_a, rate_b = (F.col("guess")[index] for index in range(3))
    return em_step(best_fits).select(
        "exp_group",
        "users",
        F.when(rate_a <= rate_b, weight).otherwise(1 - weight).alias("weight_low"),
        F.least(rate_a, rate_b).alias("ctr_low"),
        F.greatest(rate_a, rate_b).alias("ctr_high"),
        "log_likelihood",
    )
