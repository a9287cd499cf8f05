"""Analysis jobs that write result tables. Each reads its event log once; reruns overwrite the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import (
    clusters,
    experiments,
    resampling,
    retention,
    return_model,
    stats,
)
from feedlens.operators.events import unpivot_metrics
from feedlens.operators.experiments import PAIR_KEYS, Arms
from feedlens.operators.histograms import histogram
from feedlens.operators.spines import explode_records, records_to_df
from feedlens.periods import Period
from feedlens.session import materialize
from feedlens.sources.tables import replace_table, replace_tables

CHART_BINS = 50


def _get_experiment_units(
    feed: DataFrame, period: Period, group_ids: Sequence[int]
) -> DataFrame:
    return experiments.units(experiments.filter_group_events(feed, period, group_ids))


def retention_study(feed: DataFrame, output: str, cohorts: Period) -> DataFrame:
    """Write cohort cells, retention histograms and daily maximum churn; return the rank test results."""
    cells_df = replace_table(
        retention.cohort_cells(feed, cohorts), f"{output}/retention_cells"
    )
    return replace_tables(
        feed.sparkSession,
        output,
        retention_histogram=lambda: retention.compute_retention_histogram(cells_df),
        worst_churn=lambda: retention.compute_daily_max_churn(cells_df),
        retention_tests=lambda: retention.compare_sources(cells_df),
    )["retention_tests"]


def _evaluate_split(
    sizes_df: DataFrame, tests_df: DataFrame, replicates: int
) -> DataFrame:
    return sizes_df.join(
        stats.check_p_value_uniformity(tests_df, PAIR_KEYS, bounded=True),
        PAIR_KEYS,
        "left",
    ).select(
        F.col("n_control").alias("n_a"),
        F.col("n_treatment").alias("n_b"),
        "sample_size",
        F.lit(replicates).alias("replicates"),
        "false_positive_pct",
        "ks_d",
        "ks_p",
        "uniform_rejected",
    )


def aa_check(
    feed: DataFrame,
    output: str,
    period: Period,
    arms: Arms,
    replicates: int = resampling.SUBSAMPLES,
    sample_size: int = resampling.SAMPLE_SIZE,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Validate group assignment with an A/A test on two untreated groups; return a one-row summary.

    With an unbiased split, the p-values of subsample tests are uniform and about 5% are at or below
    0.05. Also writes the p-values and histograms of the p-values and per-user CTR.
    """
    spark = feed.sparkSession
    units_df = materialize(_get_experiment_units(feed, period, arms))
    ctr_df = experiments.with_sides(units_df.withColumnRenamed("ctr", "value"), [arms])
    sizes_df = resampling.compute_sample_sizes(
        ctr_df, experiments.create_pairs_df(spark, [arms]), sample_size
    )
    tests_df = replace_tables(
        spark,
        output,
        aa_pvalues=lambda: resampling.run_subsample_tests(
            ctr_df, PAIR_KEYS, sizes_df, replicates, seed
        ),
        aa_ctr_histogram=lambda: histogram(ctr_df, PAIR_KEYS, ["exp_group"]),
    )["aa_pvalues"]
    p_values_df = tests_df.withColumnRenamed("p_value", "value")
    return replace_tables(
        spark,
        output,
        aa_verdict=lambda: _evaluate_split(sizes_df, tests_df, replicates),
        aa_pvalue_histogram=lambda: histogram(p_values_df, PAIR_KEYS, bins=CHART_BINS),
    )["aa_verdict"]


def ab_test(
    feed: DataFrame,
    output: str,
    period: Period,
    arms: Arms,
    replicates: int = resampling.BOOTSTRAP_REPLICATES,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Run both two-sample tests on raw, smoothed and bucketed CTR and return the six results.

    Also writes the group summary, the bootstrap replicates and a histogram of each metric.
    """
    spark = feed.sparkSession
    units_df = materialize(_get_experiment_units(feed, period, arms))
    ctr_variants_df = materialize(experiments.ctr_variants(units_df, arms))
    metrics_df = records_to_df(
        spark, [{"metric": name} for name in ("ctr", "smoothed_ctr", "bucket_ctr")]
    )

    def write_bootstrap_and_build_histograms() -> DataFrame:
        arm_units_df = experiments.with_sides(units_df, [arms])
        pairs_df = experiments.create_pairs_df(spark, [arms])
        replicates_df = resampling.compute_bootstrap_replicates(
            arm_units_df, pairs_df, replicates, seed
        )
        chart_series = [
            {
                "metric": "ctr",
                "exp_group": arms.control_group,
                "value": F.col("ctr_control"),
            },
            {
                "metric": "ctr",
                "exp_group": arms.treatment_group,
                "value": F.col("ctr_treatment"),
            },
            {"metric": "difference", "exp_group": None, "value": F.col("difference")},
        ]
        unpivoted_df = replace_table(replicates_df, f"{output}/ab_bootstrap").select(
            explode_records(chart_series)
        )
        return histogram(unpivoted_df, ["metric"], ["exp_group"], CHART_BINS)

    return replace_tables(
        spark,
        output,
        ab_tests=lambda: stats.run_two_sample_tests(
            experiments.with_sides(ctr_variants_df, [arms]), metrics_df
        ),
        ab_groups=lambda: experiments.summary(units_df, ["exp_group"]),
        ab_ctr_histograms=lambda: histogram(ctr_variants_df, ["metric"], ["exp_group"]),
        ab_bootstrap_histograms=write_bootstrap_and_build_histograms,
    )["ab_tests"]


def linearization_study(
    feed: DataFrame,
    output: str,
    period: Period,
    pairs: Sequence[Arms],
    digits: int | None = experiments.LINEARIZED_DIGITS,
) -> DataFrame:
    """Report whether linearized likes are more sensitive than CTR for each pair of arms.

    Also writes the group summary and histograms of both metrics.
    """
    units_df = _get_experiment_units(feed, period, experiments.get_group_ids(pairs))
    linearized_df = materialize(experiments.linearize_likes(units_df, pairs, digits))
    metrics = ["ctr", "linearized_likes"]
    unpivoted_df = unpivot_metrics(linearized_df, [*PAIR_KEYS, "exp_group"], metrics)
    return replace_tables(
        feed.sparkSession,
        output,
        linearized_tests=lambda: experiments.compare_sensitivity(linearized_df, pairs),
        linearized_groups=lambda: experiments.summary(
            linearized_df, [*PAIR_KEYS, "exp_group"], metrics
        ),
        linearized_histograms=lambda: histogram(
            unpivoted_df, [*PAIR_KEYS, "metric"], ["exp_group"]
        ),
    )["linearized_tests"]


def return_study(
    feed: DataFrame, output: str, training: Period, scoring: Period
) -> DataFrame:
    """Train and save the next-day return model, then score later cohorts with the saved model."""
    if training.last >= scoring.first:
        raise ValueError("The scored users must start after the training users")
    features_df = materialize(
        return_model.build_first_day_features(
            feed, Period(training.first, scoring.last)
        )
    )
    model_df = return_model.train(features_df.filter(return_model.started_in(training)))
    saved_model_df = replace_table(model_df, f"{output}/return_model")
    scores_df = return_model.score(
        features_df.filter(return_model.started_in(scoring)), saved_model_df
    )
    replace_table(
        return_model.evaluate_auc(scores_df), f"{output}/return_model_quality"
    )
    return scores_df


def usage_study(
    events: DataFrame, output: str, count: int = clusters.NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Group users into ``count`` clusters by usage and write a profile of each cluster."""
    usage_df = materialize(clusters.aggregate_user_usage(events))
    clustered_df = clusters.with_cluster(
        usage_df, clusters.fit_centroids(usage_df, count, seed)
    )
    replace_table(clusters.cluster_profiles(clustered_df), f"{output}/usage_clusters")
    return clustered_df
