"""Audience metrics: exact active user counts, service overlap and growth accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.measures import in_feed, view_and_like_counts
from feedlens.functions.numbers import safe_divide
from feedlens.operators.events import with_date, filter_by_period
from feedlens.operators.spines import (
    left_join_to_spine,
    build_date_spine,
    explode_records,
)
from feedlens.periods import DAY, Period

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def daily_service_overlap(events: DataFrame) -> DataFrame:
    """Count the users per date who used both services, only the feed or only the messenger."""
    user_days = events.groupBy("date", "user_id").agg(
        F.bool_or(in_feed()).alias("feed"), F.bool_or(~in_feed()).alias("messenger")
    )
    used_feed = F.col("feed")
    used_messenger = F.col("messenger")
    return user_days.groupBy("date").agg(
        F.count_if(used_feed & used_messenger).alias("both_users"),
        F.count_if(~used_messenger).alias("feed_only"),
        F.count_if(~used_feed).alias("messenger_only"),
        F.count("*").alias("total_users"),
    )


def feed_only_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return feed users who never sent a message, with their activity and received message count."""
    feed_users = (
        with_date(feed)
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("active_days"),
            *view_and_like_counts(),
        )
    )
    participants = [
        {"user_id": F.col("user_id"), "sent": True},
        {"user_id": F.col("receiver_id"), "sent": False},
    ]
    message_counts = (
        messages.select(explode_records(participants))
        .groupBy("user_id")
        .agg(
            F.count_if("sent").alias("sent"),
            F.count_if(~F.col("sent")).alias("received"),
        )
    )
    return (
        feed_users.join(message_counts, "user_id", "left")
        .fillna(0, ["sent", "received"])
        .filter(F.col("sent") == 0)
        .select(*feed_users.columns, F.col("received").alias("messages_received"))
    )


def rolling_active_users(events: DataFrame, period: Period) -> DataFrame:
    """Compute exact trailing DAU, WAU, MAU and stickiness for every day of ``period``.

    Each active day covers the dates until that user's next active day. User-days are aggregated by
    date and days covered, so only the counts, not per-user rows, are exploded over the next month.
    """
    max_days = max(TRAILING_DAYS.values())
    scan_period = Period(period.first - (max_days - 1) * DAY, period.last)
    user_days = (
        filter_by_period(events, scan_period).select("user_id", "date").distinct()
    )
    next_active_date = F.lead("date").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    days_covered = F.least(F.datediff(next_active_date, "date"), F.lit(max_days))
    counts = (
        user_days.withColumn("stands", days_covered).groupBy("date", "stands").count()
    )
    exploded = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1))
    )
    audiences = exploded.groupBy(F.date_add("date", "age").alias("date")).agg(
        *[
            F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
            for name, days in TRAILING_DAYS.items()
        ]
    )
    daily_counts = left_join_to_spine(
        audiences, build_date_spine(events.sparkSession, period), list(TRAILING_DAYS)
    )
    return daily_counts.withColumn("stickiness", safe_divide("dau", "mau"))


def weekly_growth_accounting(feed: DataFrame, period: Period) -> DataFrame:
    """Count new, retained, returned and churned (``gone``) users per week starting in ``period``."""
    week = F.col("week_start")
    user_weeks = (
        filter_by_period(feed, period).select(
            "user_id", F.trunc("date", "week").alias("week_start")
        )
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy(week)
    activity_gaps = user_weeks.select(
        week,
        F.datediff(week, F.lag(week).over(user_window)).alias("since"),
        F.datediff(F.lead(week).over(user_window), week).alias("until"),
    )
    gap_days = F.col("since")
    churns_next_week = ~F.col("until").eqNullSafe(7)
    status = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == 7, "retained")
        .otherwise("returned")
    )
    transitions = [
        {"week_start": week, "move": status},
        {"week_start": F.date_add(week, 7), "move": F.when(churns_next_week, "gone")},
    ]
    counts = [
        F.count_if(F.col("move") == transition).alias(f"{transition}_users")
        for transition in ("new", "retained", "returned", "gone")
    ]
    return (
        activity_gaps.select(explode_records(transitions))
        .filter(F.col("move").isNotNull() & (week <= period.last))
        .groupBy(week)
        .agg(*counts)
    )
