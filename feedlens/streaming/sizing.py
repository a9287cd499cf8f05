"""Spark settings that scale the task count with batch size to keep task sizes bounded."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 400_000
# Compressed size. An aggregation task needs 10 to 20 times as much memory.
BYTES_PER_TASK = 8 * 1024**2
TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# AQE coalesces shuffle partitions by byte size, so a task can get a huge number of narrow rows.
UNMERGED = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def small_task_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file split and coalesced partition sizes, keeping lower limits."""
    sizes = {
        key: spark.conf.get(key, None) or str(BYTES_PER_TASK) for key in TASK_SIZES
    }
    return {
        key: str(min(_parse_byte_size(size), BYTES_PER_TASK))
        for key, size in sizes.items()
    }


def estimated_rows(scan_df: DataFrame) -> int:
    """Estimate the row count of ``scan_df`` from its input file sizes, without reading any data.

    Each ``BYTES_PER_TASK`` counts as twice ``ROWS_PER_TASK``. Regardless of compression ratio, a
    shuffle sized from this estimate thus has more tasks than the scan under ``small_task_conf``.
    """
    size = scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return 2 * ROWS_PER_TASK * size // BYTES_PER_TASK


def shuffle_partitions_conf(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return a shuffle partition setting sized for ``rows``, never below the session's value."""
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), math.ceil(rows / ROWS_PER_TASK)
    )
    return {SHUFFLE_PARTITIONS: str(num_partitions)}


def high_cardinality_agg_conf(scan_df: DataFrame) -> dict[str, str]:
    """Return settings for a high-cardinality aggregation, where a task holds nearly all its input.

    Based on ``estimated_rows``, each task gets about ``ROWS_PER_TASK`` on both sides of the shuffle.
    """
    spark = scan_df.sparkSession
    max_bytes = BYTES_PER_TASK // 2
    size_conf = {
        key: str(min(int(size), max_bytes))
        for key, size in small_task_conf(spark).items()
    }
    return size_conf | shuffle_partitions_conf(spark, estimated_rows(scan_df))
