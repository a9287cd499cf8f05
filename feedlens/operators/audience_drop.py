"""Root cause analysis of a drop in daily active users, using the preceding days as a baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.daysets import DayBitmap
from feedlens.functions.measures import ATTRIBUTES, label
from feedlens.operators.events import SEGMENT_KEYS, explode_segments, filter_by_period
from feedlens.operators.ranks import with_running_totals
from feedlens.periods import DAY, Period
from feedlens.session import materialize
from feedlens.sources.schemas import conform_to_schema, create_empty_df

BASELINE_DAYS = 7
DRILLDOWN_SCHEMA = {
    "step": "int",
    **dict.fromkeys(SEGMENT_KEYS, "string"),
    "prior_user_days": "bigint",
    "users": "bigint",
    "excess_loss": "double",
}


def _build_day_bitmap(drop_day: date, baseline_days: int) -> DayBitmap:
    return DayBitmap(Period(drop_day - baseline_days * DAY, drop_day))


def _get_activity_profiles(feed: DataFrame, bitmap: DayBitmap) -> DataFrame:
    """Return a bitmap of active days per user and combination of attributes."""
    labels = [label(name).alias(name) for name in ATTRIBUTES]
    return (
        filter_by_period(feed, bitmap.period)
        .groupBy("user_id", *labels)
        .agg(bitmap.gather())
    )


def _aggregate_audiences(
    profiles: DataFrame, keys: list[str], bitmap: DayBitmap
) -> DataFrame:
    """Count distinct ``users`` on the drop day and ``prior_user_days`` before it, per key."""
    members = profiles.groupBy(*keys, "user_id").agg(bitmap.union(F.col("days")))
    return members.groupBy(*keys).agg(*_audience_counts(bitmap))


def _audience_counts(bitmap: DayBitmap) -> list[Column]:
    users = F.count_if(bitmap.holds_day(bitmap.period.last))
    return [
        users.alias("users"),
        (F.sum(bitmap.size()) - users).alias("prior_user_days"),
    ]


def rank_segment_losses(
    feed: DataFrame, drop_day: date, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Rank all segments by the number of users lost compared with their mean baseline DAU.

    ``vanished_users`` counts a segment's baseline users who were in no segment on the drop day.
    """
    bitmap = _build_day_bitmap(drop_day, baseline_days)
    active_on_drop_day = F.bool_or(bitmap.holds_day(drop_day)).over(
        Window.partitionBy("user_id")
    )
    members = (
        explode_segments(
            _get_activity_profiles(feed, bitmap).withColumn("came", active_on_drop_day)
        )
        .groupBy(*SEGMENT_KEYS, "user_id", "came")
        .agg(bitmap.union(F.col("days")))
    )
    # Keep the gain in integer user-days so that equal losses tie exactly.
    segments = materialize(
        members.groupBy(*SEGMENT_KEYS)
        .agg(
            *_audience_counts(bitmap),
            F.count_if(~F.col("came")).alias("vanished_users"),
        )
        .withColumn("gain", F.col("users") * baseline_days - F.col("prior_user_days"))
    )
    gain_counts = segments.groupBy(F.lit(drop_day).alias("date"), "gain").count()
    baseline_dau = F.col("prior_user_days") / baseline_days
    return segments.join(
        with_running_totals(gain_counts, ["date"], "gain", ["count"]), "gain"
    ).select(
        *SEGMENT_KEYS,
        F.col("users").alias("dau"),
        baseline_dau.alias("baseline_dau"),
        (baseline_dau - F.col("users")).alias("lost_users"),
        "vanished_users",
        (F.col("count_before") + 1).alias("loss_rank"),
    )


def find_missing_users(
    events: DataFrame, drop_day: date, days: int = BASELINE_DAYS
) -> DataFrame:
    """Return users who were active in the ``days`` before the drop day but not on it.

    Includes their attributes when last seen and the time of their first event in the ``days`` after.
    """
    bitmap = _build_day_bitmap(drop_day, days)
    event_date = F.col("date")
    event_time = F.col("time")
    profiles = (
        filter_by_period(events, Period(bitmap.period.first, drop_day + days * DAY))
        .groupBy("user_id", *ATTRIBUTES)
        .agg(
            bitmap.gather(),
            F.max(F.when(event_date < drop_day, event_time)).alias("last_seen"),
            F.min(F.when(event_date > drop_day, event_time)).alias("next_seen"),
        )
    )
    users = profiles.groupBy("user_id").agg(
        bitmap.union(F.col("days")),
        F.max("last_seen").alias("last_seen"),
        *[F.max(F.struct("last_seen", name))[name].alias(name) for name in ATTRIBUTES],
        F.min("next_seen").alias("next_seen"),
    )
    return users.filter(F.isnotnull("last_seen") & ~bitmap.holds_day(drop_day)).select(
        "user_id",
        bitmap.size().alias("prior_days"),
        "last_seen",
        *ATTRIBUTES,
        "next_seen",
    )


def drill_down(
    feed: DataFrame, drop_day: date, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Narrow the drop down to a combination of attributes, filtering on one more per step.

    Each step selects the segment that lost the most users beyond its share of its parent's loss.
    The log is scanned once, and each step collects only its top segment to the driver.
    """
    bitmap = _build_day_bitmap(drop_day, baseline_days)
    profiles = materialize(_get_activity_profiles(feed, bitmap))
    parent = _aggregate_audiences(profiles, [], bitmap).first()
    path = create_empty_df(feed.sparkSession, DRILLDOWN_SCHEMA)
    remaining_attributes = list(ATTRIBUTES)
    for step in range(1, len(ATTRIBUTES) + 1):
        if not parent.prior_user_days:
            break
        # Excess loss scaled by the parent's user-days. Use decimals, as it can overflow 64 bits.
        scaled_excess = (
            F.col("prior_user_days").cast("decimal(18,0)") * parent.users
            - F.col("users").cast("decimal(18,0)") * parent.prior_user_days
        )
        top_segment = materialize(
            _aggregate_audiences(
                explode_segments(profiles, remaining_attributes), SEGMENT_KEYS, bitmap
            )
            .filter(scaled_excess > 0)
            .orderBy(scaled_excess.desc(), *SEGMENT_KEYS)
            .limit(1)
            .withColumn(
                "excess_loss", scaled_excess.cast("double") / parent.prior_user_days
            )
        )
        parent = top_segment.first()
        if parent is None:
            break
        path = path.unionByName(
            conform_to_schema(
                top_segment.withColumn("step", F.lit(step)), DRILLDOWN_SCHEMA
            )
        )
        profiles = profiles.filter(F.col(parent.dimension) == parent.dimension_value)
        remaining_attributes.remove(parent.dimension)
    return path
