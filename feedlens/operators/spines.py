"""Spine tables for gap filling, so that a day or bucket without events still gets a row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.clock import interval, timestamp_ntz_lit
from feedlens.functions.measures import SERVICES
from feedlens.periods import QUARTER_HOUR, Period, QuarterHourRange


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``date`` row per day of a bounded period."""
    offsets_df = spark.range(0, len(period.days), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("date")
    )


def build_quarter_hour_spine(
    spark: SparkSession, buckets: QuarterHourRange
) -> DataFrame:
    """Return one ``ts`` row per 15-minute bucket."""
    offsets_df = spark.range(0, buckets.count, numPartitions=1)
    bucket_start = timestamp_ntz_lit(buckets.start) + interval(QUARTER_HOUR) * F.col(
        "id"
    )
    return offsets_df.select(bucket_start.alias("ts"))


def expand_by_service(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``service`` (feed and messenger)."""
    return df.withColumn("service", F.explode(F.lit(list(SERVICES))))


def explode_records(records: Sequence[Mapping[str, Any]]) -> Column:
    """Return a generator for ``select`` that emits one row per record, with fields as columns."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame from a small list of records, such as experiment group pairs."""
    return spark.range(0, 1, numPartitions=1).select(explode_records(records))


def left_join_to_spine(
    df: DataFrame, spine: DataFrame, fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join ``df`` onto ``spine`` by the spine's columns; nulls in ``fill_cols`` become 0."""
    joined_df = spine.join(df, spine.columns, "left")
    return joined_df.fillna(0, list(fill_cols)) if fill_cols else joined_df
