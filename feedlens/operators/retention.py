"""Retention analysis for daily cohorts of paid and organic users.

A user's cohort is their first active date per source over the full event history. Filtering events
first would misclassify existing users as new, so ``cohort_period`` is applied only after start
dates are computed. A cell is one cohort on one activity date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.clock import iso_weekday
from feedlens.functions.daysets import DayBitmap
from feedlens.functions.distributions import normal_two_sided_p_value
from feedlens.functions.measures import ADS, ORGANIC, SOURCES
from feedlens.functions.numbers import safe_divide
from feedlens.operators.events import unpivot_metrics, filter_by_period
from feedlens.operators.histograms import histogram
from feedlens.operators.spines import left_join_to_spine, records_to_df
from feedlens.operators.stats import CONTROL, SIDE_SIZE_COLUMNS, TREATMENT, mann_whitney
from feedlens.periods import DAY, Period

COHORT_KEYS = ["source", "start_date"]
COHORT_DAY_KEYS = [*COHORT_KEYS, "date"]
RATE_DIGITS = 3
RATE_COLUMNS = ["retention_rate", "churn_rate"]


def _filter_attributed_events(
    feed: DataFrame, period: Period, sources: Sequence[str]
) -> DataFrame:
    return filter_by_period(feed, Period(last=period.last)).filter(
        F.col("source").isin(list(sources))
    )


def build_user_activity(
    feed: DataFrame, cohort_period: Period, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return ``start_date`` and a bitmap of the period's active ``days`` per source and user."""
    return (
        _filter_attributed_events(feed, cohort_period, sources)
        .groupBy("source", "user_id")
        .agg(F.min("date").alias("start_date"), DayBitmap(cohort_period).gather())
    )


def active_days(user_activity: DataFrame, cohort_period: Period) -> DataFrame:
    """Return one row per active ``date`` for each user who started within ``cohort_period``."""
    bitmap = DayBitmap(cohort_period)
    positions = F.sequence(bitmap.position("start_date"), F.lit(bitmap.length - 1))
    return (
        user_activity.filter(F.col("start_date") >= cohort_period.first)
        .withColumn("position", F.explode(positions))
        .filter(bitmap.holds(F.col("position")))
        .withColumn("date", F.date_add(F.lit(cohort_period.first), "position"))
    )


def with_retention(cells: DataFrame) -> DataFrame:
    """Add cohort size and retention rate to ``active_users`` counts.

    All members are active on day 0, so the maximum count equals the cohort size.
    """
    cohort_size = F.max("active_users").over(Window.partitionBy(*COHORT_KEYS))
    cells_with_size = cells.select(
        *COHORT_DAY_KEYS, cohort_size.alias("cohort_size"), "active_users"
    )
    return cells_with_size.withColumn(
        "retention_rate", safe_divide("active_users", "cohort_size", RATE_DIGITS)
    )


def cohort_cells(
    feed: DataFrame, cohort_period: Period, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Compute each cohort's retention and churn on its active dates within ``cohort_period``."""
    user_days = active_days(
        build_user_activity(feed, cohort_period, sources), cohort_period
    )
    cells = with_retention(
        user_days.groupBy(*COHORT_DAY_KEYS).agg(F.count("*").alias("active_users"))
    )
    return cells.withColumn("churn_rate", 1 - F.col("retention_rate"))


def retention_matrix(cells: DataFrame, last_day: int) -> DataFrame:
    """Pivot retention to one heat map row per cohort, in ``day_0`` to ``day_<last_day>``."""
    day_columns = [
        F.expr(f"max(retention_rate) FILTER (WHERE day = {day}) AS day_{day}")
        for day in range(last_day + 1)
    ]
    cells_with_offset = cells.withColumn("day", F.datediff("date", "start_date"))
    return cells_with_offset.groupBy(*COHORT_KEYS, "cohort_size").agg(*day_columns)


def compute_retention_histogram(cells: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of cell retention rates per source, including empty bins."""
    rates = cells.withColumnRenamed("retention_rate", "value")
    bin_counts = histogram(rates, ["source"], bins=bins, keep_empty=True)
    return bin_counts.withColumnRenamed("count", "cells")


def compute_daily_max_churn(cells: DataFrame) -> DataFrame:
    """Return the maximum churn rate among active cohorts per source and date."""
    return cells.groupBy("source", "date").agg(
        F.count("*").alias("cohorts"), F.max("churn_rate").alias("max_churn_rate")
    )


def compute_weekday_profile(feed: DataFrame, cohort_period: Period) -> DataFrame:
    """Compute new users and their pooled next-day retention by source and acquisition weekday."""
    cells = cohort_cells(feed, Period(cohort_period.first, cohort_period.last + DAY))
    cohort_age = F.datediff("date", "start_date")
    active_users = F.col("active_users")
    return (
        cells.filter(F.col("start_date") <= cohort_period.last)
        .groupBy("source", iso_weekday("start_date").alias("weekday"))
        .agg(
            F.count_if(cohort_age == 0).alias("cohorts"),
            F.sum(F.when(cohort_age == 0, active_users).otherwise(0)).alias(
                "new_users"
            ),
            F.sum(F.when(cohort_age == 1, active_users).otherwise(0)).alias(
                "returned_users"
            ),
        )
        .withColumn("next_day_retention", safe_divide("returned_users", "new_users"))
    )


def compare_sources(cells: DataFrame) -> DataFrame:
    """Compare retention and churn of paid and organic cells with Mann-Whitney U tests.

    Cells of a cohort share users, so they are not independent and the p-value is only indicative.
    Churn is the complement of retention and yields the same p-value.
    """
    side = F.when(F.col("source") == ADS, CONTROL).otherwise(TREATMENT)
    rates = unpivot_metrics(cells.withColumn("side", side), ["side"], RATE_COLUMNS)
    spine = records_to_df(
        cells.sparkSession, [{"metric": name} for name in RATE_COLUMNS]
    )
    return left_join_to_spine(
        mann_whitney(rates, ["metric"], bounded=True), spine, SIDE_SIZE_COLUMNS
    ).selectExpr(
        "metric", "n_control AS n_ads", "n_treatment AS n_organic", "u", "p_value"
    )


def new_users_daily(feed: DataFrame, period: Period) -> DataFrame:
    """Compute DAU per source within ``period``, split into new and returning users."""
    user_days = (
        _filter_attributed_events(feed, period, SOURCES)
        .select("source", "user_id", "date")
        .distinct()
    )
    start_date = F.min("date").over(Window.partitionBy("source", "user_id"))
    flagged_user_days = filter_by_period(
        user_days.withColumn("is_new", F.col("date") == start_date), period
    )
    return flagged_user_days.groupBy("source", "date").agg(
        F.count("*").alias("dau"),
        F.count_if("is_new").alias("new_users"),
        F.count_if(~F.col("is_new")).alias("returning_users"),
    )


def _compute_retention_curves(
    cells: DataFrame,
    cohort_period: Period,
    segments: dict[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each segment's total ``users``, ``active`` users and pooled ``rate`` per day offset.

    Each offset includes only the cohorts that are old enough to have reached it.
    """
    cohort_age = F.datediff("date", "start_date")
    # Explode the day-0 cell so the cohort size counts at every later offset, even with no activity.
    last_offset = F.when(
        cohort_age == 0, F.datediff(F.lit(cohort_period.last), "start_date")
    ).otherwise(cohort_age)
    exploded_cells = cells.withColumn(
        "day_offset", F.explode(F.sequence(cohort_age, last_offset))
    )
    count_aggs, rates = [], {}
    for name, in_segment in segments.items():
        cohort_size = F.when(
            in_segment & (cohort_age == 0), F.col("cohort_size")
        ).otherwise(0)
        active_users = F.when(
            in_segment & (cohort_age == F.col("day_offset")), F.col("active_users")
        ).otherwise(0)
        count_aggs += [
            F.sum(cohort_size).alias(f"{name}_users"),
            F.sum(active_users).alias(f"{name}_active"),
        ]
        rates[f"{name}_rate"] = safe_divide(f"{name}_active", f"{name}_users")
    return (
        exploded_cells.groupBy("day_offset", *keys).agg(*count_aggs).withColumns(rates)
    )


def compute_source_curves(feed: DataFrame, cohort_period: Period) -> DataFrame:
    """Compute paid and organic retention curves, with a two-proportion z-test per day offset.

    Each test counts a user once per source, so unlike ``compare_sources`` it uses independent
    observations.
    """
    segments = {source: F.col("source") == source for source in (ADS, ORGANIC)}
    curves = _compute_retention_curves(
        cohort_cells(feed, cohort_period), cohort_period, segments
    )
    n_paid = F.col("ads_users").cast("double")
    n_organic = F.col("organic_users")
    pooled_rate = safe_divide(
        F.col("ads_active") + F.col("organic_active"), n_paid + n_organic
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * safe_divide(n_paid + n_organic, n_paid * n_organic)
    )
    results = curves.withColumn(
        "z", safe_divide(F.col("ads_rate") - F.col("organic_rate"), std_error)
    )
    return results.withColumn("p_value", normal_two_sided_p_value(F.abs("z")))


def compare_campaign_retention(feed: DataFrame, cohort_period: Period) -> DataFrame:
    """Compare retention of the largest paid cohort (the assumed campaign) with other paid ones."""
    source_window = Window.partitionBy("source").orderBy(
        F.desc("cohort_size"), "start_date"
    )
    campaign_date = F.first("start_date").over(source_window)
    cells = cohort_cells(feed, cohort_period, [ADS]).withColumn(
        "campaign_date", campaign_date
    )
    in_campaign = F.col("start_date") == F.col("campaign_date")
    segments = {"campaign": in_campaign, "other": ~in_campaign}
    curves = _compute_retention_curves(
        cells, cohort_period, segments, ["campaign_date"]
    )
    return curves.filter(
        F.date_add("campaign_date", "day_offset") <= cohort_period.last
    )
