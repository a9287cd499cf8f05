"""User behavior models: sessions, messaging circles, clustering and next-day return prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import studies
from feedlens.operators import circles, sessions
from feedlens.operators.clusters import NUM_CLUSTERS
from feedlens.periods import Period
from feedlens.plans.locations import resolve_output_dir, read_events, refresh_table
from feedlens.sources.inputs import read_feed, read_messages

# The one-day gap supplies the last training cohort's labels, so training uses no scoring dates.
TRAINING_STARTS = Period(date(2023, 9, 20), date(2023, 10, 10))
SCORING_STARTS = Period(date(2023, 10, 12), date(2023, 10, 18))


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_minutes: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Write user sessions and summarize their frequency and duration for paid and organic users."""
    output = resolve_output_dir(spark, output)
    sessions_df = sessions.sessions(
        read_events(spark, data_dir), timedelta(minutes=pause_minutes)
    )
    stored_sessions = refresh_table(sessions_df, output, "sessions")
    refresh_table(
        sessions.summarize_by_source(stored_sessions), output, "sessions_by_source"
    )
    return stored_sessions


def messenger_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mutual messaging, where experiment effects can spill over."""
    return circles.messenger_circles(read_messages(spark, data_dir))


def user_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = NUM_CLUSTERS,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Cluster users by behavior to compare app usage between paid and organic users."""
    events = read_events(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return studies.usage_study(events, output, clusters, seed)


def next_day_return_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_STARTS,
    scoring: Period = SCORING_STARTS,
    output: str | None = None,
) -> DataFrame:
    """Train a next-day return model on new users' first-day activity and score later cohorts."""
    feed = read_feed(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return studies.return_study(feed, output, training, scoring)
