"""Track a job's high-water mark on the event logs so each run reprocesses only what changed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedlens.functions.clock import timestamp_ntz_lit
from feedlens.operators.events import filter_by_period
from feedlens.periods import Period
from feedlens.session import materialize
from feedlens.sources import files
from feedlens.sources.tables import collect_partition_values, replace_table


def _is_unprocessed(events: DataFrame, watermark: Row) -> Column:
    """Return a predicate for rows loaded after the watermark or dated outside its period.

    Rows loaded exactly at the watermark are included if their count has changed, since more rows
    can arrive with the same timestamp.
    """
    loaded_at = F.col("loaded_at")
    watermark_ts = timestamp_ntz_lit(watermark.loaded_at)
    event_date = F.col("date")
    count_changed = events.filter(loaded_at == watermark_ts).count() != watermark.rows
    is_new = loaded_at >= watermark_ts if count_changed else loaded_at > watermark_ts
    return (
        is_new
        | (event_date < F.lit(watermark.first_day))
        | (event_date > F.lit(watermark.last_day))
    )


@contextmanager
def days_with_arrivals(
    events: DataFrame, period: Period, path: str
) -> Iterator[list[date]]:
    """Yield the dates in ``period`` with events not yet processed by a successful run.

    The watermark at ``path`` advances only if the context exits without an error. If there is no
    watermark, all events are treated as unprocessed.
    """
    spark = events.sparkSession
    unprocessed_df = filter_by_period(events, period)
    recent_df = events
    watermark = (
        spark.read.parquet(path).first() if files.is_complete(spark, path) else None
    )
    if watermark:
        unprocessed_df = unprocessed_df.filter(_is_unprocessed(events, watermark))
        recent_df = events.filter(
            F.col("loaded_at") >= timestamp_ntz_lit(watermark.loaded_at)
        )
    latest_ts = recent_df.agg(F.max("loaded_at")).first()[0]
    latest_df = (
        recent_df.filter(F.col("loaded_at") == timestamp_ntz_lit(latest_ts))
        if latest_ts
        else recent_df.limit(0)
    )
    period_bounds = {"first_day": period.first, "last_day": period.last}
    next_watermark_df = materialize(
        latest_df.groupBy("loaded_at")
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {name: F.lit(day).cast("date") for name, day in period_bounds.items()}
        )
    )
    yield collect_partition_values(unprocessed_df, "date")
    replace_table(next_watermark_df, path)
    files.mark_complete(spark, path)
