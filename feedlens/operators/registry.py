"""Analyse every registered experiment in one pass over the feed.

Experiments may overlap and share groups; an event counts in each one that it matches.
"""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.distributions import chi_square_1df_p_value
from feedlens.functions.hashing import hash_bucket
from feedlens.functions.measures import ctr, view_and_like_counts
from feedlens.functions.numbers import safe_divide
from feedlens.operators import experiments, stats
from feedlens.operators.events import unpivot_metrics, filter_by_period
from feedlens.operators.skew import join_lookup
from feedlens.operators.spines import left_join_to_spine, explode_records
from feedlens.periods import Period
from feedlens.session import materialize

ARM_KEYS = ["experiment_id", "side"]
TEST_KEYS = ["experiment_id", "metric"]
UNIT_METRICS = ["ctr", "likes", "views"]
# Relative tolerance below which a difference of sums is treated as zero.
FLOAT_TOLERANCE = 1e-14


def _explode_arms(registry: DataFrame) -> DataFrame:
    arms = [{"side": side, "exp_group": F.col(f"{side}_group")} for side in stats.SIDES]
    return registry.select(
        "experiment_id", "start_date", "end_date", explode_records(arms)
    )


def assign_events(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per event and matching experiment, with the arm in ``side``.

    Registry statistics are collected first: the row count determines the join strategy, and the
    date range limits the scan.
    """
    registry_stats = registry.agg(
        F.count("*").alias("experiments"),
        F.min("start_date").alias("first"),
        F.when(F.count("end_date") == F.count("*"), F.max("end_date")).alias("last"),
    ).first()
    events = filter_by_period(
        feed, Period(registry_stats["first"], registry_stats["last"])
    )
    event_date = F.col("date")
    return (
        join_lookup(
            events,
            _explode_arms(registry),
            ["exp_group"],
            2 * registry_stats.experiments,
        )
        .filter(
            event_date.between(F.col("start_date"), F.coalesce("end_date", event_date))
        )
        .drop("start_date", "end_date")
    )


def units(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute likes, views and CTR per experiment, arm and user."""
    units_df = experiments.units(
        assign_events(feed, registry), [*ARM_KEYS, "exp_group"]
    )
    return units_df.select(*ARM_KEYS, "user_id", "exp_group", "likes", "views", "ctr")


def unpivot_unit_metrics(units_df: DataFrame) -> DataFrame:
    """Unpivot per-user CTR, likes and views to long format."""
    return unpivot_metrics(units_df, ARM_KEYS, UNIT_METRICS)


def summarize_arms(units_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the size and summary metrics of every experiment arm, including empty arms."""
    count_columns = ["users", "users_with_ctr", "likes", "views"]
    return left_join_to_spine(
        experiments.summary(units_df, ARM_KEYS),
        _explode_arms(registry).select(*ARM_KEYS),
        count_columns,
    )


def _fill_missing_tests(results: DataFrame, registry: DataFrame) -> DataFrame:
    spine = registry.select(
        "experiment_id", F.explode(F.lit(UNIT_METRICS)).alias("metric")
    )
    return left_join_to_spine(results, spine, stats.SIDE_SIZE_COLUMNS)


def run_welch_tests(units_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Run Welch's t-test on CTR, likes and views for every experiment."""
    results = stats.welch(unpivot_unit_metrics(units_df), TEST_KEYS)
    report = results.select(
        *TEST_KEYS,
        *stats.SIDE_SIZE_COLUMNS,
        *stats.SIDE_MEAN_COLUMNS,
        "t",
        "dof",
        "p_value",
    )
    return _fill_missing_tests(report, registry)


def run_mann_whitney_tests(units_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test on CTR, likes and views for every experiment."""
    return _fill_missing_tests(
        stats.mann_whitney(unpivot_unit_metrics(units_df), TEST_KEYS), registry
    )


def run_power_analysis(
    feed: DataFrame,
    registry: DataFrame,
    run_date: date,
    baseline_days: int,
    relative_effect: float,
    power: float,
) -> DataFrame:
    """Estimate the minimum detectable effect and required sample size of every experiment.

    The baseline is its groups' last ``baseline_days`` complete days before it starts.
    ``detectable_change`` is the smallest difference in means that a two-sided test of that duration
    detects with probability ``power``. ``users_needed`` is the sample size per arm required to
    detect ``relative_effect`` with the same power.
    """
    inv_cdf = NormalDist().inv_cdf
    z = round(inv_cdf(1 - stats.ALPHA / 2) + inv_cdf(power), 6)
    cutoff_date = F.least("start_date", F.lit(run_date))
    baselines = registry.withColumns(
        {
            "start_date": F.date_sub(cutoff_date, baseline_days),
            "end_date": F.date_sub(cutoff_date, 1),
        }
    )
    size_aggs = [
        F.count(stats.when_side(side, "value")).alias(f"n_{side}")
        for side in stats.SIDES
    ]
    moments = (
        unpivot_unit_metrics(units(feed, baselines))
        .groupBy(*TEST_KEYS)
        .agg(
            *size_aggs, F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
        )
    )
    scaled_sd = z * F.col("sd")
    std_error_factor = F.sqrt(
        sum(safe_divide(F.lit(1), size) for size in stats.SIDE_SIZE_COLUMNS)
    )
    baseline_stats = _fill_missing_tests(moments, registry).join(
        baselines, "experiment_id"
    )
    return baseline_stats.select(
        *TEST_KEYS,
        F.col("start_date").alias("baseline_start"),
        *(*stats.SIDE_SIZE_COLUMNS, "mean", "sd"),
        (scaled_sd * std_error_factor).alias("detectable_change"),
        (2 * safe_divide(scaled_sd, relative_effect * F.col("mean")) ** 2).alias(
            "users_needed"
        ),
    )


def linearized_tests(units_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Run Welch's t-test on unrounded linearized likes, a user-level test of pooled CTR.

    The mean and variance of ``likes - ctr_control * views`` are derived from the moments of likes
    and views. This takes a single pass and avoids joining the control CTR back to the user rows.
    """
    control_ctr = F.col("ctr_control")
    aggregates, moments = [], {}
    for side in stats.SIDES:
        likes, views = (stats.when_side(side, name) for name in ("likes", "views"))
        stats_struct = F.struct(
            F.avg(likes).alias("likes"),
            F.avg(views).alias("views"),
            F.var_samp(likes).alias("var_likes"),
            F.var_samp(views).alias("var_views"),
            F.covar_samp(likes, views).alias("covariance"),
        )
        aggregates += [F.count(likes).alias(f"n_{side}"), stats_struct.alias(side)]
        arm_stats = F.col(side)
        variance_sum = (
            arm_stats["var_likes"] + control_ctr * control_ctr * arm_stats["var_views"]
        )
        variance = variance_sum - 2 * control_ctr * arm_stats["covariance"]
        moments[f"mean_{side}"] = arm_stats["likes"] - control_ctr * arm_stats["views"]
        moments[f"var_{side}"] = F.when(
            variance < FLOAT_TOLERANCE * variance_sum, 0.0
        ).otherwise(variance)
    results = stats.with_welch(
        units_df.groupBy("experiment_id")
        .agg(*aggregates)
        .withColumns(
            {f"ctr_{s}": safe_divide(f"{s}.likes", f"{s}.views") for s in stats.SIDES}
        )
        .withColumns(moments)
    )
    report_columns = [
        *stats.SIDE_SIZE_COLUMNS,
        "ctr_control",
        "ctr_treatment",
        "t",
        "p_value",
    ]
    spine = registry.select("experiment_id")
    return left_join_to_spine(
        results.select("experiment_id", *report_columns), spine, stats.SIDE_SIZE_COLUMNS
    )


def run_bucket_tests(
    feed: DataFrame, registry: DataFrame, num_buckets: int = experiments.NUM_BUCKETS
) -> DataFrame:
    """Run the Welch and Mann-Whitney tests on the pooled CTR of hash buckets.

    Events are aggregated directly into buckets to avoid shuffling per-user rows.
    """
    bucket_ctrs = materialize(
        assign_events(feed, registry)
        .groupBy(*ARM_KEYS, hash_bucket("user_id", num_buckets))
        .agg(*view_and_like_counts())
        .select(*ARM_KEYS, ctr().alias("value"))
    )
    return stats.run_two_sample_tests(
        bucket_ctrs, registry.select("experiment_id"), bounded=True
    )


def check_split_balance(
    feed: DataFrame, registry: DataFrame, alpha: float = stats.ALPHA
) -> DataFrame:
    """Test each experiment for sample ratio mismatch against 50/50 and count crossover users."""
    user_flags = (
        assign_events(feed, registry)
        .groupBy("experiment_id", "user_id")
        .agg(*[F.bool_or(F.col("side") == side).alias(side) for side in stats.SIDES])
        .withColumn("crossover", F.col(stats.CONTROL) & F.col(stats.TREATMENT))
    )
    count_columns = {f"{flag}_users": flag for flag in (*stats.SIDES, "crossover")}
    user_counts = user_flags.groupBy("experiment_id").agg(
        *[F.count_if(flag).alias(name) for name, flag in count_columns.items()]
    )
    control = F.col("control_users")
    treatment = F.col("treatment_users")
    return (
        left_join_to_spine(
            user_counts, registry.select("experiment_id"), list(count_columns)
        )
        .withColumn(
            "chi_square", safe_divide((control - treatment) ** 2, control + treatment)
        )
        .withColumn("p_value", chi_square_1df_p_value(F.col("chi_square")))
        .withColumn("unbalanced", F.col("p_value") < alpha)
    )


def run_cumulative_daily_tests(
    feed: DataFrame, registry: DataFrame, last_day: date
) -> DataFrame:
    """Run Welch's t-test on cumulative CTR as of each day's end, without correcting for peeking.

    A user's cumulative CTR is constant from one active day until the next. Users are aggregated to
    partial moments per such date range, and only the moments are exploded to one row per day.
    """
    end_date = F.least("end_date", F.lit(last_day))
    started_experiments = registry.withColumn("end_date", end_date).filter(
        F.col("start_date") <= F.col("end_date")
    )
    user_days = (
        assign_events(feed, started_experiments)
        .groupBy(*ARM_KEYS, "user_id", "date")
        .agg(*view_and_like_counts())
    )
    user_window = Window.partitionBy(*ARM_KEYS, "user_id").orderBy("date")
    cumulative_ctrs = user_days.select(
        *ARM_KEYS,
        "date",
        F.coalesce(
            F.date_sub(F.lead("date").over(user_window), 1), F.lit(last_day)
        ).alias("until"),
        safe_divide(
            F.sum("likes").over(user_window), F.sum("views").over(user_window)
        ).alias("value"),
    )
    range_moments = cumulative_ctrs.groupBy(*ARM_KEYS, "date", "until").agg(
        *stats.partial_moment_aggs()
    )
    partial_moments = range_moments.withColumn(
        "date", F.explode(F.sequence("date", "until"))
    )
    experiment_dates = F.explode(F.sequence("start_date", "end_date"))
    date_spine = started_experiments.select(
        "experiment_id", experiment_dates.alias("date")
    )
    results = stats.with_welch(
        stats.merge_side_moments(partial_moments, date_spine.columns)
    )
    return left_join_to_spine(results, date_spine, stats.SIDE_SIZE_COLUMNS).select(
        *date_spine.columns, *experiments.WELCH_REPORT_COLUMNS
    )
