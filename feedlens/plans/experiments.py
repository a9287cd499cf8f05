"""A/A checks and A/B analysis for a single pair of groups or all registered experiments.

When ``units_from`` is set, registry tests read the snapshot that ``experiment_units`` wrote to
that output location instead of scanning the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs import studies
from feedlens.operators import experiments, registry, resampling, sketches
from feedlens.operators.experiments import (
    NUM_BUCKETS,
    LINEARIZED_DIGITS,
    PAIR_KEYS,
    SMOOTHING_ALPHA,
    Arms,
)
from feedlens.operators.histograms import histogram
from feedlens.operators.mixture import fit_ctr_mixture
from feedlens.operators.resampling import (
    BOOTSTRAP_REPLICATES,
    SAMPLE_SIZE,
    SEED,
    SUBSAMPLES,
)
from feedlens.periods import DAY, Period
from feedlens.plans import defaults
from feedlens.plans.defaults import AA_ARMS, AA_WEEK, AB_ARMS, AB_WEEK, RANKING_PAIRS
from feedlens.plans.locations import resolve_output_dir, refresh_table
from feedlens.session import materialize
from feedlens.sources.inputs import read_experiments, read_feed

UNITS_TABLE = "experiment_units"


def _read_units(
    spark: SparkSession, data_dir: str, period: Period, groups: Sequence[int]
) -> DataFrame:
    return experiments.units(
        experiments.filter_group_events(read_feed(spark, data_dir), period, groups)
    )


def _read_feed_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir), read_experiments(spark, data_dir)


def _read_units_and_registry(
    spark: SparkSession, data_dir: str, units_from: str | None
) -> tuple[DataFrame, DataFrame]:
    registry_df = read_experiments(spark, data_dir)
    if units_from:
        return spark.read.parquet(f"{units_from}/{UNITS_TABLE}"), registry_df
    return registry.units(read_feed(spark, data_dir), registry_df), registry_df


def arm_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    arms: Arms = AA_ARMS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample of users with views from each group."""
    viewers = _read_units(spark, data_dir, period, arms).filter(F.isnotnull("ctr"))
    sample = resampling.sample_users(viewers, ["exp_group"], sample_size, seed)
    return sample.select("exp_group", "draw", "user_id", "ctr")


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    arms: Arms = AA_ARMS,
    replicates: int = SUBSAMPLES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch's t-test on CTR for random A/A subsamples, returning one row per replicate."""
    units = materialize(
        _read_units(spark, data_dir, period, arms).withColumnRenamed("ctr", "value")
    )
    user_ctr = experiments.with_sides(units, [arms])
    sample_sizes = resampling.compute_sample_sizes(
        user_ctr, experiments.create_pairs_df(spark, [arms]), sample_size
    )
    return resampling.run_subsample_tests(
        user_ctr, PAIR_KEYS, sample_sizes, replicates, seed
    ).selectExpr(
        "replicate",
        "sample_size",
        "mean_control AS mean_a",
        "mean_treatment AS mean_b",
        "var_control AS var_a",
        "var_treatment AS var_b",
        "t",
        "p_value",
    )


def aa_split_check(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    arms: Arms = AA_ARMS,
    replicates: int = SUBSAMPLES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Validate randomization using the false positive rate and uniformity of subsample p-values."""
    feed = read_feed(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return studies.aa_check(feed, output, period, arms, replicates, sample_size, seed)


def aa_daily_uniformity(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.PRE_TREATMENT_PERIOD,
    groups: Sequence[int] = defaults.GROUPS,
) -> DataFrame:
    """Validate randomization by testing each group pair's daily p-values for uniformity."""
    return experiments.check_daily_uniformity(
        read_feed(spark, data_dir), period, groups
    )


def ab_test_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    arms: Arms = AB_ARMS,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Compare raw, smoothed and bucketed CTR between two groups using t-tests and rank tests."""
    feed = read_feed(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return studies.ab_test(feed, output, period, arms, replicates, seed)


def ctr_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    arms: Arms = AB_ARMS,
) -> DataFrame:
    """Compute user CTR histograms for both arms, using shared bins derived from the data."""
    user_ctr = _read_units(spark, data_dir, period, arms).withColumnRenamed(
        "ctr", "value"
    )
    bins = histogram(experiments.with_sides(user_ctr, [arms]), PAIR_KEYS, ["exp_group"])
    return bins.drop(*PAIR_KEYS).withColumnRenamed("count", "users")


def smoothed_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    arms: Arms = AB_ARMS,
    alpha: float = SMOOTHING_ALPHA,
) -> DataFrame:
    """Shrink each user's CTR toward the group CTR to reduce noise from users with few views."""
    return experiments.smooth_ctr(
        _read_units(spark, data_dir, period, arms), arms, alpha
    )


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    arms: Arms = AB_ARMS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute pooled CTR per deterministic user hash bucket in both groups."""
    return experiments.bucket_ctr(
        _read_units(spark, data_dir, period, arms), ["exp_group"], buckets
    )


def bootstrap_replicates(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    arms: Arms = AB_ARMS,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute Poisson bootstrap replicates of both groups' pooled CTR and their difference."""
    units = experiments.with_sides(_read_units(spark, data_dir, period, arms), [arms])
    pairs_df = experiments.create_pairs_df(spark, [arms])
    return resampling.compute_bootstrap_replicates(
        units, pairs_df, replicates, seed
    ).drop(*PAIR_KEYS)


def ctr_mixture_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    arms: Arms = AB_ARMS,
) -> DataFrame:
    """Model bimodal CTR by fitting a mixture of low-CTR and high-CTR components to each group."""
    return fit_ctr_mixture(_read_units(spark, data_dir, period, arms))


def experiment_segment_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    arms: Arms = AB_ARMS,
) -> DataFrame:
    """Test the treatment effect on CTR within each gender, age, OS and source segment."""
    return experiments.segment_effects(read_feed(spark, data_dir), period, arms)


def linearized_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    pairs: Sequence[Arms] = RANKING_PAIRS,
    digits: int | None = LINEARIZED_DIGITS,
) -> DataFrame:
    """Linearize CTR into an additive per-user metric: ``likes - ctr_control * views``."""
    units = _read_units(spark, data_dir, period, experiments.get_group_ids(pairs))
    metric_cols = ["likes", "views", "ctr", "ctr_control", "linearized_likes"]
    linearized = experiments.linearize_likes(units, pairs, digits)
    return linearized.select("exp_group", "user_id", "control_group", *metric_cols)


def linearized_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    pairs: Sequence[Arms] = RANKING_PAIRS,
    digits: int | None = LINEARIZED_DIGITS,
    output: str | None = None,
) -> DataFrame:
    """Compare the test sensitivity of linearized likes and raw CTR for each pair of groups."""
    feed = read_feed(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return studies.linearization_study(feed, output, period, pairs, digits)


def experiment_units(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write likes, views and CTR per user for every registered experiment."""
    return refresh_table(
        registry.units(*_read_feed_and_registry(spark, data_dir)), output, UNITS_TABLE
    )


def experiment_arm_summary(
    spark: SparkSession, data_dir: str, *, units_from: str | None = None
) -> DataFrame:
    """Summarize size, totals, mean CTR and pooled CTR per arm of every registered experiment."""
    return registry.summarize_arms(
        *_read_units_and_registry(spark, data_dir, units_from)
    )


def experiment_power_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    days: int = 7,
    change: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Estimate the minimum detectable effect and required sample size from pre-experiment data."""
    return registry.run_power_analysis(
        *_read_feed_and_registry(spark, data_dir), run_date, days, change, power
    )


def split_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every registered experiment for sample ratio mismatch and crossover users."""
    return registry.check_split_balance(*_read_feed_and_registry(spark, data_dir))


def experiments_welch(
    spark: SparkSession, data_dir: str, *, units_from: str | None = None
) -> DataFrame:
    """Run Welch's t-test on CTR, likes and views for every registered experiment."""
    return registry.run_welch_tests(
        *_read_units_and_registry(spark, data_dir, units_from)
    )


def experiments_mann_whitney(
    spark: SparkSession, data_dir: str, *, units_from: str | None = None
) -> DataFrame:
    """Run the Mann-Whitney U test on CTR, likes and views for every registered experiment."""
    return registry.run_mann_whitney_tests(
        *_read_units_and_registry(spark, data_dir, units_from)
    )


def experiments_linearized(
    spark: SparkSession, data_dir: str, *, units_from: str | None = None
) -> DataFrame:
    """Test the pooled CTR of every registered experiment using linearized likes."""
    return registry.linearized_tests(
        *_read_units_and_registry(spark, data_dir, units_from)
    )


def experiments_bucket_tests(
    spark: SparkSession, data_dir: str, *, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on pooled CTR per hash bucket for every experiment."""
    return registry.run_bucket_tests(*_read_feed_and_registry(spark, data_dir), buckets)


def bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
    units_from: str | None = None,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each experiment's pooled CTR difference."""
    units, registry_df = _read_units_and_registry(spark, data_dir, units_from)
    experiment_ids = registry_df.select("experiment_id")
    return resampling.compute_bootstrap_interval(
        units, experiment_ids, replicates, seed
    )


def experiment_daily_progress(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Run a cumulative CTR test as of the end of each day for every registered experiment."""
    return registry.run_cumulative_daily_tests(
        *_read_feed_and_registry(spark, data_dir), run_date - DAY
    )


def approx_unit_quantiles(
    spark: SparkSession, data_dir: str, *, units_from: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of user CTR, likes and views per arm of every experiment."""
    units, _ = _read_units_and_registry(spark, data_dir, units_from)
    return sketches.estimate_quantiles(
        registry.unpivot_unit_metrics(units), [*registry.ARM_KEYS, "metric"]
    )
