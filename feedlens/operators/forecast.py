"""A seasonal forecast of active users per quarter-hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.clock import iso_weekday, time_of_day
from feedlens.functions.numbers import safe_divide
from feedlens.operators.anomalies import bucket_counts
from feedlens.operators.events import bucket_by_quarter_hour
from feedlens.operators.spines import (
    left_join_to_spine,
    expand_by_service,
    build_quarter_hour_spine,
)
from feedlens.periods import DAY, Period, QuarterHourRange, start_of_day


def _apply_seasonal_factor(season: Column) -> Column:
    """Scale ``expected`` by the season's actual-to-predicted ratio in the training data.

    Add-one smoothing avoids a zero factor for a season that happened to have no activity.
    """
    season_window = Window.partitionBy("service", season)
    predicted = F.sum(F.when(F.isnotnull("known"), F.col("expected"))).over(
        season_window
    )
    factor = (F.sum("known").over(season_window) + 1) / (predicted + 1)
    return F.col("expected") * F.coalesce(factor, F.lit(1.0))


def seasonal_forecast(
    events_df: DataFrame,
    training_period: Period,
    horizon_days: int = 7,
    coverage: float = 0.95,
) -> DataFrame:
    """Forecast active users after ``training_period``, with prediction intervals and actuals.

    The model is a linear trend times a weekday factor times a time-of-day factor. Count noise
    grows with the square root of the mean, so the interval scales the training residual quantiles
    accordingly. Unlike variance, quantiles are robust to historical spikes and outages.
    """
    end = training_period.last + (horizon_days + 1) * DAY
    buckets = QuarterHourRange(start_of_day(training_period.first), start_of_day(end))
    counts_df = bucket_counts(
        bucket_by_quarter_hour(events_df, buckets.start, buckets.end)
    )
    spine_df = expand_by_service(
        build_quarter_hour_spine(events_df.sparkSession, buckets)
    )
    window = Window.partitionBy("service")
    observed = F.col("known")
    day = F.col("day")
    expected = F.col("expected")
    users = F.col("users")

    linear_fit = (
        F.regr_intercept(observed, day).over(window)
        + F.regr_slope(observed, day).over(window) * day
    )
    trend = F.greatest(F.coalesce(linear_fit, F.avg(observed).over(window)), F.lit(0.0))
    fitted_df = (
        left_join_to_spine(
            counts_df.select("service", "ts", "users"), spine_df, ["users"]
        )
        .withColumn(
            "day", F.datediff(F.col("ts").cast("date"), F.lit(training_period.last))
        )
        .withColumn("known", F.when(day <= 0, users))
        .withColumn("expected", trend)
        .withColumn("expected", _apply_seasonal_factor(iso_weekday("ts")))
        .withColumn("expected", _apply_seasonal_factor(time_of_day("ts")))
        .withColumn("residual", safe_divide(observed - expected, F.sqrt(expected)))
    )

    def prediction_bound(probability: float) -> Column:
        return expected + F.percentile("residual", probability).over(window) * F.sqrt(
            expected
        )

    tail_probability = (1 - coverage) / 2
    # User counts are integers, so an interval of 0.1 to 0.9 would alert on every bucket.
    lower = prediction_bound(tail_probability)
    upper = prediction_bound(1 - tail_probability)
    clamped_lower = F.greatest(
        F.floor(F.least(lower, expected)).cast("double"), F.lit(0.0)
    )
    intervals_df = fitted_df.withColumns(
        {"bottom": clamped_lower, "top": F.greatest(upper, F.rint(upper), expected)}
    )
    alert = ~users.between(F.col("bottom"), F.col("top"))
    return intervals_df.filter(day > 0).select(
        "service", "ts", "users", "expected", "bottom", "top", alert.alias("alert")
    )
