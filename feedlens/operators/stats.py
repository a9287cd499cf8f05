"""Statistical tests implemented as aggregations, so that many tests run in a single pass.

The input has a double ``value`` column and, for two-sample tests, a ``side`` column that is
``control`` or ``treatment``. ``by`` lists the grouping keys that identify each test. Null values
are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.distributions import (
    ks_p_value,
    normal_two_sided_p_value,
    t_two_sided_p_value,
)
from feedlens.functions.numbers import safe_divide
from feedlens.operators.ranks import with_running_totals
from feedlens.operators.spines import left_join_to_spine

CONTROL, TREATMENT = "control", "treatment"
SIDES = (CONTROL, TREATMENT)
SIDE_SIZE_COLUMNS = ["n_control", "n_treatment"]
SIDE_MEAN_COLUMNS = ["mean_control", "mean_treatment"]
ALPHA = 0.05


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within its iteration limit."""


def when_side(side: str, value: Column | str) -> Column:
    """Return ``value`` for rows on the given side, and null otherwise."""
    return F.when(
        F.col("side") == side, F.col(value) if isinstance(value, str) else value
    )


def _zero_if_constant(variance: Column, min_value: Column, max_value: Column) -> Column:
    """Set the variance of a constant sample to exactly zero.

    Merging partial means leaves floating-point error, which would yield a spuriously large t.
    """
    return F.when(min_value == max_value, 0.0).otherwise(variance)


def compute_side_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each side's size (``n_``), mean (``mean_``) and unbiased variance (``var_``)."""
    aggs = []
    for side in SIDES:
        value = when_side(side, "value")
        variance = _zero_if_constant(F.var_samp(value), F.min(value), F.max(value))
        aggs += [
            F.count(value).alias(f"n_{side}"),
            F.avg(value).alias(f"mean_{side}"),
            variance.alias(f"var_{side}"),
        ]
    return df.groupBy(*by).agg(*aggs)


def partial_moment_aggs() -> list[Column]:
    """Return the partial aggregates that ``merge_side_moments`` combines."""
    return [
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def merge_side_moments(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge a bounded number of partial aggregates per side (Chan, Golub and LeVeque 1983).

    The output matches that of ``compute_side_moments``.
    """
    n, mean = F.col("n"), F.col("mean")
    test_window = Window.partitionBy(*by)
    pooled_means = {
        f"centre_{side}": safe_divide(
            *[F.sum(when_side(side, term)).over(test_window) for term in (n * mean, n)]
        )
        for side in SIDES
    }
    aggs = []
    for side, mean_col in zip(SIDES, pooled_means):
        size = F.coalesce(F.sum(when_side(side, n)), F.lit(0))
        sum_squares = F.sum(
            when_side(side, F.col("squares") + n * (mean - F.col(mean_col)) ** 2)
        )
        min_value = F.min(when_side(side, "low"))
        max_value = F.max(when_side(side, "high"))
        aggs += [
            size.alias(f"n_{side}"),
            F.max(mean_col).alias(f"mean_{side}"),
            _zero_if_constant(
                safe_divide(sum_squares, size - 1), min_value, max_value
            ).alias(f"var_{side}"),
        ]
    return partials_df.withColumns(pooled_means).groupBy(*by).agg(*aggs)


def with_welch(moments_df: DataFrame) -> DataFrame:
    """Add Welch's ``t`` (control minus treatment), ``dof`` and two-sided ``p_value``.

    All three are null if either side has fewer than two values or both sides are constant.
    """
    n_a, n_b = map(F.col, SIDE_SIZE_COLUMNS)
    se_sq_a = safe_divide("var_control", n_a)
    se_sq_b = safe_divide("var_treatment", n_b)
    se_sq_diff = F.when(
        (n_a > 1) & (n_b > 1) & (se_sq_a + se_sq_b > 0), se_sq_a + se_sq_b
    )
    stats_df = moments_df.withColumn("noise", se_sq_diff).withColumns(
        {
            "t": (F.col("mean_control") - F.col("mean_treatment")) / F.sqrt("noise"),
            "dof": safe_divide(
                F.col("noise") ** 2,
                safe_divide(se_sq_a**2, n_a - 1) + safe_divide(se_sq_b**2, n_b - 1),
            ),
        }
    )
    return stats_df.withColumn(
        "p_value", t_two_sided_p_value(F.col("t"), F.col("dof"))
    ).drop("noise")


def welch(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Welch's t-test (Welch 1947), also returning each side's size, mean and variance."""
    return with_welch(compute_side_moments(df, by))


def mann_whitney(
    df: DataFrame, by: Sequence[str], *, bounded: bool = False
) -> DataFrame:
    """Run the Mann-Whitney U test (Mann and Whitney 1947) on exact ranks.

    ``u`` counts the pairs in which control is larger, with ties counted as 0.5. ``z`` and the
    two-sided ``p_value`` use the normal approximation with tie and continuity corrections. All
    three are null if either side is empty or all values are tied. See ``with_running_totals``
    for ``bounded``.
    """
    counts_df = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in SIDES])
    )
    # Cast to double, because cubing a large tie count overflows a 64-bit integer.
    control_count, treatment_count = (F.col(side).cast("double") for side in SIDES)
    tie_count = control_count + treatment_count
    totals_df = (
        with_running_totals(counts_df, by, "value", [TREATMENT], bounded=bounded)
        .groupBy(*by)
        .agg(
            *[F.sum(side).alias(f"n_{side}") for side in SIDES],
            F.sum(
                control_count * (F.col("treatment_before") + treatment_count / 2)
            ).alias("u"),
            F.sum(tie_count * tie_count * tie_count - tie_count).alias("ties"),
            F.count("*").alias("distinct_values"),
        )
    )
    n_a, n_b = (F.col(size_col).cast("double") for size_col in SIDE_SIZE_COLUMNS)
    n_pairs, n = n_a * n_b, n_a + n_b
    u = F.when((n_pairs > 0) & (F.col("distinct_values") > 1), F.col("u"))
    variance = n_pairs / 12 * (n + 1 - safe_divide("ties", n * (n - 1)))
    z = safe_divide(F.abs(u - n_pairs / 2) - 0.5, F.sqrt(variance))
    stats_df = totals_df.select(*by, *SIDE_SIZE_COLUMNS, u.alias("u"), z.alias("z"))
    return stats_df.withColumn("p_value", normal_two_sided_p_value(F.col("z")))


def run_two_sample_tests(
    df: DataFrame, keys_df: DataFrame, *, bounded: bool = False
) -> DataFrame:
    """Return one ``welch`` and one ``mann_whitney`` result row for each test key in ``keys_df``."""
    by = keys_df.columns
    results = {
        "welch": welch(df, by).withColumnRenamed("t", "statistic"),
        "mann_whitney": mann_whitney(df, by, bounded=bounded).withColumnRenamed(
            "u", "statistic"
        ),
    }
    welch_df, mann_whitney_df = (
        result_df.select(
            *by, F.lit(name).alias("test"), *SIDE_SIZE_COLUMNS, "statistic", "p_value"
        )
        for name, result_df in results.items()
    )
    spine = keys_df.withColumn("test", F.explode(F.lit(list(results))))
    return left_join_to_spine(
        welch_df.unionByName(mann_whitney_df), spine, SIDE_SIZE_COLUMNS
    )


def check_p_value_uniformity(
    results_df: DataFrame,
    by: Sequence[str],
    alpha: float = ALPHA,
    *,
    bounded: bool = False,
) -> DataFrame:
    """Check whether ``p_value`` is uniformly distributed, as expected under the null hypothesis.

    Returns the number of ``tests``, the percentage of p-values at or below ``alpha``, and the
    result of a Kolmogorov-Smirnov test against the uniform distribution.
    """
    p = F.col("p_value")
    counts_df = results_df.filter(p.isNotNull()).groupBy(*by, p).count()
    n_below = F.col("count_before")
    n_total = F.col("count_total")
    ks_distance = F.greatest(
        (n_below + F.col("count")) / n_total - p, p - n_below / n_total
    )
    false_positives = F.sum(F.when(p <= alpha, F.col("count")).otherwise(0))
    return (
        with_running_totals(counts_df, by, "p_value", ["count"], bounded=bounded)
        .groupBy(*by)
        .agg(
            F.sum("count").alias("tests"),
            (100 * false_positives / F.sum("count")).alias("false_positive_pct"),
            F.max(ks_distance).alias("ks_d"),
        )
        .withColumn("ks_p", ks_p_value(F.col("ks_d"), F.col("tests")))
        .withColumn("uniform_rejected", F.col("ks_p") < alpha)
    )
