"""Key metrics by day, period, quarter-hour, segment and post, for reports and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.measures import (
    CTR_DIGITS,
    FEED,
    MESSENGER,
    SOURCES,
    VIEW,
    active_users,
    ctr,
    in_feed,
    label,
    messages_sent,
    view_and_like_counts,
)
from feedlens.functions.numbers import percent_change, safe_divide, sum_columns
from feedlens.operators.events import (
    unpivot_metrics,
    with_date,
    bucket_by_quarter_hour,
    mask_single_row_users,
    with_service,
    count_segment_users,
)
from feedlens.operators.skew import join_lookup
from feedlens.operators.spines import (
    left_join_to_spine,
    explode_records,
    build_quarter_hour_spine,
)
from feedlens.periods import QuarterHourRange
from feedlens.session import materialize

FEED_METRICS = ["posts", "views", "likes", "ctr"]
MESSENGER_METRICS = ["messages_sent"]
DAU_BY_SOURCE = [f"dau_{source}" for source in SOURCES]
TOTALS = ["views", "likes", "messages"]


def _source_flags() -> list[Column]:
    return [F.bool_or(F.col("source") == source).alias(source) for source in SOURCES]


def _dau_counts_by_source(is_user: Column) -> list[Column]:
    return [
        F.count_if(is_user & F.col(source)).alias(f"dau_{source}") for source in SOURCES
    ]


def feed_daily(feed_df: DataFrame) -> DataFrame:
    """Compute DAU, views and likes per date."""
    return (
        with_date(feed_df)
        .groupBy("date")
        .agg(active_users().alias("dau"), *view_and_like_counts())
    )


def app_feed_daily(feed_df: DataFrame) -> DataFrame:
    """Compute DAU, distinct posts, views, likes, CTR and DAU by source for each date.

    Four distinct counts in one aggregation would expand each event into five rows. Grouping sets
    by user and by post expand it into only two.
    """
    grouped_df = (
        with_date(feed_df)
        .groupingSets(
            [["date", "user_id"], ["date", "post_id"]], "date", "user_id", "post_id"
        )
        .agg(*view_and_like_counts(), *_source_flags())
    )
    is_user = F.col("user_id").isNotNull()
    daily_df = grouped_df.groupBy("date").agg(
        F.count("user_id").alias("dau"),
        F.count("post_id").alias("posts"),
        *[
            F.sum(F.when(is_user, F.col(name))).alias(name)
            for name in ("views", "likes")
        ],
        *_dau_counts_by_source(is_user),
    )
    daily_df = daily_df.withColumn("ctr", ctr(CTR_DIGITS))
    return daily_df.select("date", "dau", *FEED_METRICS, *DAU_BY_SOURCE)


def app_message_daily(messages_df: DataFrame) -> DataFrame:
    """Count senders, messages and senders by source for each date."""
    senders_df = (
        with_date(messages_df)
        .groupBy("date", "user_id")
        .agg(messages_sent().alias("messages_sent"), *_source_flags())
    )
    return senders_df.groupBy("date").agg(
        F.count("user_id").alias("dau"),
        *sum_columns("messages_sent"),
        *_dau_counts_by_source(F.lit(True)),
    )


def daily_series(
    feed_df: DataFrame, messages_df: DataFrame, dau_cols: Sequence[str]
) -> DataFrame:
    """Return both services' daily metrics in long format, including the given DAU columns."""

    def to_long_format(
        daily_df: DataFrame, service: str, metrics: list[str]
    ) -> DataFrame:
        return unpivot_metrics(
            with_service(daily_df, service), ["service", "date"], [*dau_cols, *metrics]
        )

    return to_long_format(app_feed_daily(feed_df), FEED, FEED_METRICS).unionByName(
        to_long_format(app_message_daily(messages_df), MESSENGER, MESSENGER_METRICS)
    )


def day_over_day(series_df: DataFrame) -> DataFrame:
    """Compare each metric with its value on the service's previous date with events."""
    metric_window = Window.partitionBy("service", "metric").orderBy("date")
    return series_df.select(
        "service",
        "metric",
        "date",
        F.lag("date").over(metric_window).alias("prev_date"),
        "value",
        F.lag("value").over(metric_window).alias("prev_value"),
    ).withColumn("change_pct", percent_change(F.col("value"), F.col("prev_value")))


def get_latest_records(
    series_df: DataFrame, limit: int, order_col: str = "date"
) -> DataFrame:
    """Return the latest ``limit`` rows for each service and metric."""
    recency_window = Window.partitionBy("service", "metric").orderBy(F.desc(order_col))
    ranked_df = series_df.withColumn("recency", F.row_number().over(recency_window))
    return ranked_df.filter(F.col("recency") <= limit).drop("recency")


def kpi_history(events_df: DataFrame) -> DataFrame:
    """Compute active users and totals for both services by day, week (from Monday) and month."""
    user_days_df = events_df.groupBy("date", "user_id").agg(
        F.bool_or(in_feed()).alias("feed"),
        F.bool_or(~in_feed()).alias("messenger"),
        *view_and_like_counts(),
        messages_sent().alias("messages"),
    )
    grains = [
        {"grain": "day", "period_start": F.col("date")},
        {"grain": "week", "period_start": F.trunc("date", "week")},
        {"grain": "month", "period_start": F.trunc("date", "month")},
    ]
    user_periods_df = (
        user_days_df.select("*", explode_records(grains))
        .groupBy("grain", "period_start", "user_id")
        .agg(
            *[F.bool_or(flag).alias(flag) for flag in ("feed", "messenger")],
            *sum_columns(*TOTALS),
        )
    )
    periods_df = user_periods_df.groupBy("grain", "period_start").agg(
        F.count_if("feed").alias("feed_users"),
        F.count_if("messenger").alias("messenger_users"),
        F.count("*").alias("app_users"),
        *sum_columns(*TOTALS),
    )
    return periods_df.withColumn("ctr", ctr())


def intraday_kpis(events_df: DataFrame, buckets: QuarterHourRange) -> DataFrame:
    """Compute KPIs per quarter-hour across both services, with running totals since midnight.

    Cumulative distinct users is also a running sum: each user counts in their first bucket of the day.
    """
    user_buckets_df = (
        bucket_by_quarter_hour(events_df, buckets.start, buckets.end)
        .groupBy("ts", "user_id")
        .agg(*view_and_like_counts(), messages_sent().alias("messages"))
    )
    day = F.col("ts").cast("date")
    per_bucket_df = (
        user_buckets_df.withColumn(
            "first_ts", F.min("ts").over(Window.partitionBy("user_id", day))
        )
        .groupBy("ts")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("ts") == F.col("first_ts")).alias("arrivals"),
            *sum_columns(*TOTALS),
        )
    )
    spine_df = build_quarter_hour_spine(events_df.sparkSession, buckets)
    cumulative_window = Window.partitionBy(day).orderBy("ts")
    cumulative_df = left_join_to_spine(
        per_bucket_df, spine_df, ["users", "arrivals", *TOTALS]
    ).select(
        "ts",
        "users",
        *TOTALS,
        F.sum("arrivals").over(cumulative_window).alias("users_so_far"),
        *[
            F.sum(name).over(cumulative_window).alias(f"{name}_so_far")
            for name in TOTALS
        ],
    )
    return cumulative_df.withColumn(
        "ctr_so_far", safe_divide("likes_so_far", "views_so_far")
    )


def kpi_by_segment(
    feed_df: DataFrame, dimensions: Sequence[str] = ("gender", "os", "source")
) -> DataFrame:
    """Compute daily feed KPIs for every subset of ``dimensions``, labeling rolled-up ones ``all``.

    Events are pre-aggregated per user and day before being expanded for each grouping set.
    """
    user_days_df = (
        with_date(feed_df)
        .groupBy("date", "user_id", *[label(name).alias(name) for name in dimensions])
        .agg(*view_and_like_counts())
    )
    grouping_sets = [["date"]]
    for name in dimensions:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    segments_df = (
        mask_single_row_users(user_days_df, "date")
        .groupingSets(grouping_sets, "date", *dimensions)
        .agg(count_segment_users().alias("dau"), *sum_columns("views", "likes"))
    )
    sliced_by = F.concat_ws(
        ",", *[F.when(F.col(name).isNotNull(), name) for name in dimensions]
    )
    return segments_df.select(
        "date",
        F.when(sliced_by == "", "total").otherwise(sliced_by).alias("sliced_by"),
        *[F.coalesce(name, F.lit("all")).alias(name) for name in dimensions],
        "dau",
        "views",
        "likes",
        ctr().alias("ctr"),
    )


def top_posts(feed_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most viewed posts per day, with likes, reach and CTR.

    Reach is computed only for the top posts. Doing so for all posts would shuffle most of the log.
    """
    events_df = with_date(feed_df).filter(F.col("post_id").isNotNull())
    rank_window = Window.partitionBy("date").orderBy(F.desc("views"), "post_id")
    top_posts_df = materialize(
        events_df.groupBy("date", "post_id")
        .agg(*view_and_like_counts())
        .filter(F.col("views") > 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
    )
    views_df = events_df.filter(F.col("action") == VIEW)
    return (
        join_lookup(views_df, top_posts_df, ["date", "post_id"], top_posts_df.count())
        .groupBy("date", "position", "post_id", "views", "likes")
        .agg(active_users().alias("reach"))
        .withColumn("ctr", ctr())
    )
