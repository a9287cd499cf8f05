"""Predict next-day retention from a new user's first-day activity.

The model is a logistic regression, stored as a small coefficient table with one row per feature.
This makes it easy to inspect, and scoring needs only column arithmetic.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.clock import iso_weekday
from feedlens.functions.measures import ADS, view_and_like_counts
from feedlens.functions.numbers import safe_divide
from feedlens.operators import stats
from feedlens.operators.events import unpivot_metrics, filter_by_period
from feedlens.operators.spines import records_to_df
from feedlens.periods import DAY, Period

INTERCEPT = "intercept"
# L2 regularization strength, as an equivalent user count. Limits overfitting on small datasets.
PRIOR_USERS = 10


def build_first_day_features(feed: DataFrame, cohort_period: Period) -> DataFrame:
    """Build first-day features and the ``returned`` label for new users in ``cohort_period``."""
    # Earlier dates only show that the user is not new, so clamp them to a single date.
    clamped_date = F.greatest("date", F.lit(cohort_period.first - DAY)).alias(
        "start_date"
    )
    user_days = (
        filter_by_period(feed, Period(last=cohort_period.last + DAY))
        .groupBy("user_id", clamped_date)
        .agg(
            *view_and_like_counts(),
            F.bool_or(F.col("source").eqNullSafe(ADS)).alias("from_ads"),
            F.bool_or(F.col("os").eqNullSafe("iOS")).alias("on_ios"),
            (F.max("time") - F.min("time")).cast("long").alias("seconds"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("start_date")
    returned = (
        F.lead("start_date").over(user_window).eqNullSafe(F.date_add("start_date", 1))
    )
    return (
        user_days.withColumns(
            {"visit": F.row_number().over(user_window), "returned": returned}
        )
        .filter((F.col("visit") == 1) & started_in(cohort_period))
        .drop("visit")
    )


def started_in(period: Period) -> Column:
    """Return whether ``start_date`` is within ``period``."""
    return F.col("start_date").between(period.first, period.last)


def _build_feature_columns() -> dict[str, Column]:
    """Return the model's feature expressions by name. Features are never null."""
    columns = {
        "log_views": F.log1p("views"),
        "log_likes": F.log1p("likes"),
        "log_seconds": F.log1p("seconds"),
        "from_ads": F.col("from_ads"),
        "on_ios": F.col("on_ios"),
        "next_day_is_weekend": iso_weekday(F.date_add("start_date", 1)) >= 6,
    }
    return {name: column.cast("double") for name, column in columns.items()}


def train(users: DataFrame) -> DataFrame:
    """Fit the model to the output of ``build_first_day_features``.

    ``influence`` is the change in log-odds per standard deviation of the feature. If either class
    is missing, fall back to an intercept-only model that predicts the smoothed base rate.
    """
    features = _build_feature_columns()
    stddev_aggs = [
        F.stddev_pop(column).alias(name) for name, column in features.items()
    ]
    count_aggs = [F.count("*").alias("n"), F.count_if("returned").alias("back")]
    summary = users.agg(*count_aggs, *stddev_aggs).first()
    intercept = math.log((summary.back + 1) / (summary.n - summary.back + 1))
    weights = [0.0] * len(features)
    if 0 < summary.back < summary.n:
        training_df = users.select(
            array_to_vector(F.array(*features.values())).alias("features"),
            F.col("returned").cast("double").alias("label"),
        )
        reg_param = PRIOR_USERS / summary.n
        model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
            training_df
        )
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    coefficients = [{"input": INTERCEPT, "weight": intercept, "influence": 0.0}] + [
        {"input": name, "weight": weight, "influence": weight * (summary[name] or 0.0)}
        for name, weight in zip(features, weights)
    ]
    return records_to_df(users.sparkSession, coefficients)


def score(users: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each user's ``probability`` of returning, using a model from ``train``."""
    features = {INTERCEPT: F.lit(1.0), **_build_feature_columns()}
    weights = dict(model.select("input", "weight").take(len(features)))
    log_odds = sum(column * weights[name] for name, column in features.items())
    return users.select(
        "user_id",
        "start_date",
        F.col("views").alias("first_day_views"),
        "returned",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def evaluate_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for a baseline that uses only first-day views."""
    side = F.when(F.col("returned"), stats.CONTROL).otherwise(stats.TREATMENT)
    predictors = ["probability", "first_day_views"]
    values = unpivot_metrics(scores.withColumn("side", side), ["side"], predictors)
    n_positive, n_negative = map(F.col, stats.SIDE_SIZE_COLUMNS)
    means = values.groupBy("metric").agg(F.avg("value").alias("mean"))
    results = stats.mann_whitney(values, ["metric"]).join(means, "metric")
    return results.select(
        F.col("metric").alias("predictor"),
        (n_positive + n_negative).alias("users"),
        safe_divide(n_positive, n_positive + n_negative).alias("share_returned"),
        "mean",
        safe_divide("u", n_positive.cast("double") * n_negative).alias("auc"),
    )
