"""Filter events by time, union the two logs, and explode rows into segments."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.clock import timestamp_ntz_lit, floor_to_quarter_hour
from feedlens.functions.measures import ATTRIBUTES, FEED, MESSENGER, label
from feedlens.periods import Period

SEGMENT_KEYS = ["dimension", "dimension_value"]


def with_date(log: DataFrame) -> DataFrame:
    """Add ``date``, the date part of ``time``.

    If the log is partitioned by ``event_date``, rename that column so date filters prune partitions.
    """
    if "date" in log.columns:
        return log
    if "event_date" in log.columns:
        return log.withColumnRenamed("event_date", "date")
    return log.withColumn("date", F.col("time").cast("date"))


def filter_by_period(log: DataFrame, period: Period) -> DataFrame:
    """Return the events within ``period``, with a ``date`` column."""
    events = with_date(log)
    if period.first:
        events = events.filter(F.col("date") >= period.first)
    if period.last:
        events = events.filter(F.col("date") <= period.last)
    return events


def filter_by_dates(log: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the events on ``dates``. The enclosing range filter enables predicate pushdown."""
    date_range = Period(min(dates, default=None), max(dates, default=None))
    return filter_by_period(log, date_range).filter(F.col("date").isin(list(dates)))


def bucket_by_quarter_hour(
    log: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return the events in ``[start, end)`` with ``ts``, the start of their quarter-hour bucket.

    Filters on the raw timestamp because a filter on the bucket would not be pushed down to the scan.
    """
    events = filter_by_period(log, Period(start.date() if start else None, end.date()))
    if start:
        events = events.filter(F.col("time") >= timestamp_ntz_lit(start))
    return events.filter(F.col("time") < timestamp_ntz_lit(end)).withColumn(
        "ts", floor_to_quarter_hour()
    )


def with_service(log: DataFrame, service: str) -> DataFrame:
    """Label rows with their ``service``."""
    return log.withColumn("service", F.lit(service))


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, adding ``service`` and ``date``. Columns missing from a log are null."""
    return with_service(with_date(feed), FEED).unionByName(
        with_service(with_date(messages), MESSENGER), allowMissingColumns=True
    )


def explode_segments(
    df: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Unpivot dimension columns into rows of ``dimension`` and ``dimension_value``.

    A single aggregation over the result replaces a separate scan for each dimension.
    """
    id_columns = [name for name in df.columns if name not in dimensions]
    labelled = df.withColumns({name: label(name) for name in dimensions})
    return labelled.unpivot(id_columns, list(dimensions), *SEGMENT_KEYS)


def mask_single_row_users(visits: DataFrame, period_column: str) -> DataFrame:
    """Set ``user_id`` to null where a user has only one row for a value of ``period_column``.

    Attributes rarely change, so nearly all users appear in each segment at most once. Without an
    ID their rows are aggregated map-side, however many segments they are exploded into. Count the
    result with ``count_segment_users``.
    """
    row_count = F.count("*").over(Window.partitionBy(period_column, "user_id"))
    return visits.withColumn("user_id", F.when(row_count > 1, F.col("user_id")))


def count_segment_users() -> Column:
    """Return the exact distinct user count for rows from ``mask_single_row_users``."""
    return F.count_if(F.isnull("user_id")) + F.count_distinct("user_id")


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into rows of ``metric`` and a double ``value``."""
    as_doubles = df.select(*keys, *[F.col(name).cast("double") for name in metrics])
    return as_doubles.unpivot(list(keys), list(metrics), "metric", "value")
