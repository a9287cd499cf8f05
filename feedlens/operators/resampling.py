"""Random sampling, repeated subsample tests and the Poisson bootstrap.

Every RNG is seeded with a hash of its group's keys, so results are independent of input order and
partitioning, and task retries are deterministic. Users with identical metric values are
interchangeable, so resampling operates on counts of distinct values and its cost barely grows
with the number of users.

The pandas UDFs depend only on NumPy and pandas, so executors do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from feedlens.functions.numbers import safe_divide
from feedlens.operators import stats
from feedlens.operators.ranks import with_running_totals
from feedlens.operators.spines import left_join_to_spine

SEED = 0
SAMPLE_SIZE = 500
SUBSAMPLES = 10_000
BOOTSTRAP_REPLICATES = 2_000
VALUES_PER_BLOCK = 100_000
DRAWS_PER_CHUNK = 250_000
BOOTSTRAP_BLOCKS = 4


def _seeded_hash(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _build_result_schema(df: DataFrame, keys: Sequence[str], result_ddl: str) -> str:
    dtypes = dict(df.dtypes)
    return ", ".join([*(f"`{key}` {dtypes[key]}" for key in keys), result_ddl])


def _repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce small, CPU-heavy partitions."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *keys
    ).groupBy(*keys)


def sample_users(
    units_df: DataFrame, by: Sequence[str], size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` users per group, numbered in the ``draw`` column.

    Spark keeps only each task's first ``size`` rows before the shuffle, provided that ``size`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    sample_window = Window.partitionBy(*by).orderBy(
        _seeded_hash(seed, *by, "user_id"), "user_id"
    )
    return units_df.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= size
    )


def compute_sample_sizes(
    df: DataFrame, tests: DataFrame, max_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Compute each test's arm sizes and ``sample_size`` (half the smaller, up to ``max_size``)."""
    arm_sizes = stats.compute_side_moments(df, tests.columns).select(
        *tests.columns, *stats.SIDE_SIZE_COLUMNS
    )
    half_min_size = F.floor(F.least(*stats.SIDE_SIZE_COLUMNS) / 2)
    return left_join_to_spine(arm_sizes, tests, stats.SIDE_SIZE_COLUMNS).withColumn(
        "sample_size", F.least(half_min_size, F.lit(max_size)).cast("int")
    )


def _make_block_sampler(
    passthrough_columns: list[str],
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a UDF that computes partial moments of a block of values for a chunk of replicates."""

    def sample_without_replacement(
        rng: np.random.Generator, population_size: int, shape: tuple
    ) -> np.ndarray:
        """Draw distinct indices per row. Redrawing duplicates keeps all subsets equally likely."""
        indices = rng.integers(population_size, size=shape)
        pending_rows = np.arange(shape[0])
        while len(pending_rows):
            indices[pending_rows] = np.sort(indices[pending_rows], axis=1)
            dup_rows, dup_columns = np.nonzero(
                np.diff(indices[pending_rows], axis=1) == 0
            )
            indices[pending_rows[dup_rows], dup_columns] = rng.integers(
                population_size, size=len(dup_rows)
            )
            pending_rows = pending_rows[np.unique(dup_rows)]
        return indices

    def sample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("value")
        params = block.head(1).to_dict("records")[0]
        rng = np.random.default_rng(params["stream"] % 2**64)
        replicate_ids = range(params["first"], params["last"] + 1)
        user_indices = sample_without_replacement(
            rng, params["users_total"], (len(replicate_ids), params["sample_size"])
        )
        offsets = block["users_before"].to_numpy()
        outside_block = (user_indices < offsets[0]) | (
            user_indices >= offsets[0] + block["users"].sum()
        )
        value_indices = np.searchsorted(offsets, user_indices, side="right") - 1
        values = np.ma.masked_array(
            block["value"].to_numpy()[value_indices], outside_block
        )
        n = values.count(axis=1)
        moments = {
            "replicate": replicate_ids,
            "n": n,
            "mean": values.mean(axis=1),
            "squares": values.var(axis=1) * n,
            "low": values.min(axis=1),
            "high": values.max(axis=1),
        }
        return pd.DataFrame(
            {**{key: params[key] for key in passthrough_columns}, **moments}
        )[n > 0]

    return sample_block


def run_subsample_tests(
    df: DataFrame,
    by: Sequence[str],
    sample_sizes: DataFrame,
    num_replicates: int = SUBSAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch's t-test on independent subsamples of both arms, each drawn without replacement.

    ``sample_sizes`` comes from ``compute_sample_sizes``; tests with a sample size below two produce
    no rows. It is broadcast, so the tests must come from a fixed list.

    Users are indexed in value order and the values are split into blocks. For each chunk of
    replicates, every block draws the same user indices and aggregates those within its range.
    """
    arm_keys = [*by, "side"]
    value_counts = (
        df.where(F.isnotnull("value"))
        .groupBy(*arm_keys, "value")
        .agg(F.count("*").alias("users"), F.lit(1).alias("levels"))
    )
    chunk_size = F.ceil(F.lit(DRAWS_PER_CHUNK) / F.col("sample_size")).cast("int")
    eligible_tests = sample_sizes.where(F.col("sample_size") >= 2).select(
        *by, "sample_size"
    )
    blocks = (
        with_running_totals(value_counts, arm_keys, "value", ["users", "levels"])
        .join(F.broadcast(eligible_tests), list(by))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.lit(num_replicates), chunk_size))
        )
        .withColumn(
            "last", F.least(F.col("first") + chunk_size - 1, F.lit(num_replicates))
        )
        .withColumn("block", F.floor(F.col("levels_before") / VALUES_PER_BLOCK))
        .withColumn("stream", _seeded_hash(seed, *arm_keys, "first"))
    )
    group_keys = [*arm_keys, "block", "first"]
    passthrough_columns = [*arm_keys, "sample_size"]
    result_ddl = (
        "replicate int, n bigint, mean double, squares double, low double, high double"
    )
    schema = _build_result_schema(blocks, passthrough_columns, result_ddl)
    partial_moments = _repartition_and_group(blocks, group_keys).applyInPandas(
        _make_block_sampler(passthrough_columns), schema
    )
    return stats.with_welch(
        stats.merge_side_moments(partial_moments, [*by, "replicate", "sample_size"])
    )


def _bootstrap(
    units_df: DataFrame, by: Sequence[str], num_replicates: int, seed: int
) -> DataFrame:
    """Compute each arm's pooled CTR per replicate. Replicate 0 is the observed sample.

    The sum of n independent Poisson(1) weights is one Poisson(n) weight, so n users with the same
    likes and views need a single draw.
    """
    arm_keys = [*by, "side"]
    value_counts = (
        units_df.groupBy(*arm_keys, "likes", "views")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "block", F.pmod(F.xxhash64("likes", "views"), F.lit(BOOTSTRAP_BLOCKS))
        )
        .withColumn("stream", _seeded_hash(seed, *arm_keys, "block"))
    )
    batch_size = max(1, DRAWS_PER_CHUNK // num_replicates)

    def compute_weighted_totals(block: pd.DataFrame) -> pd.DataFrame:
        params = block.head(1).to_dict("records")[0]
        rng = np.random.default_rng(params["stream"] % 2**64)
        sorted_rows = block.sort_values(["likes", "views"])[
            ["users", "likes", "views"]
        ].to_numpy()
        totals = np.zeros((num_replicates + 1, 2), np.int64)
        for start in range(0, len(sorted_rows), batch_size):
            user_counts, metrics = np.hsplit(
                sorted_rows[start : start + batch_size], [1]
            )
            weights = np.hstack(
                [
                    user_counts,
                    rng.poisson(user_counts, (len(user_counts), num_replicates)),
                ]
            )
            totals += weights.T @ metrics
        sums = {
            "replicate": range(num_replicates + 1),
            "likes": totals[:, 0],
            "views": totals[:, 1],
        }
        return pd.DataFrame({**{key: params[key] for key in arm_keys}, **sums})

    def sum_for_side(column: str, side: str) -> Column:
        return F.sum(stats.when_side(side, column))

    result_ddl = "replicate int, likes bigint, views bigint"
    ctr_aggs = [
        safe_divide(sum_for_side("likes", side), sum_for_side("views", side)).alias(
            f"ctr_{side}"
        )
        for side in stats.SIDES
    ]
    return (
        _repartition_and_group(value_counts, [*arm_keys, "block"])
        .applyInPandas(
            compute_weighted_totals,
            _build_result_schema(value_counts, arm_keys, result_ddl),
        )
        .groupBy(*by, "replicate")
        .agg(*ctr_aggs)
        .withColumn("difference", F.col("ctr_treatment") - F.col("ctr_control"))
    )


def compute_bootstrap_replicates(
    units_df: DataFrame,
    tests: DataFrame,
    num_replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute both arms' pooled CTR and their difference, per row of ``tests`` and replicate.

    In each replicate, a user's likes and views share the same Poisson(1) weight.
    """
    spine = tests.withColumn(
        "replicate", F.explode(F.sequence(F.lit(1), F.lit(num_replicates)))
    )
    return left_join_to_spine(
        _bootstrap(units_df, tests.columns, num_replicates, seed), spine
    )


def compute_bootstrap_interval(
    units_df: DataFrame,
    tests: DataFrame,
    num_replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
    alpha: float = stats.ALPHA,
) -> DataFrame:
    """Compute treatment minus control pooled CTR and a percentile confidence interval per test."""
    is_observed = F.col("replicate") == 0
    difference = F.col("difference")
    resampled_difference = F.when(~is_observed, difference)
    intervals = (
        _bootstrap(units_df, tests.columns, num_replicates, seed)
        .groupBy(*tests.columns)
        .agg(
            F.max(F.when(is_observed, difference)).alias("difference"),
            F.percentile(resampled_difference, alpha / 2).alias("ci_low"),
            F.percentile(resampled_difference, 1 - alpha / 2).alias("ci_high"),
        )
        .withColumn("significant", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))
    )
    return left_join_to_spine(intervals, tests)
