"""Replay stored tables through a landing zone to backfill a streaming job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import session_settings, run_concurrently
from feedlens.sources import files
from feedlens.streaming.landing import LandingZone
from feedlens.streaming.sizing import BYTES_PER_TASK

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def replay_in_batches(
    landing: LandingZone,
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    cutoffs: Sequence[Column],
) -> Iterator[int]:
    """Replay all rows unchanged, in batches ordered by ``arrival_col``, yielding after each batch.

    Batch ``n`` holds the remaining rows before ``cutoffs[n]``, and a final batch holds the rest.
    Each table is staged once per landing zone, and a batch is published by renaming its
    directory, so a rerun resumes where it stopped without duplicating rows.
    """
    spark = landing.spark
    staging_dir = f"{landing.path}/staging"
    batch_index_expr = sum(
        ((F.col(arrival_col) >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )

    def stage_table(name: str) -> None:
        if not files.is_complete(spark, f"{staging_dir}/{name}"):
            batched_df = tables[name].withColumn("delivery", batch_index_expr)
            # A row group cannot be split across tasks, so cap its size at one task's target input.
            writer = batched_df.write.option("parquet.block.size", BYTES_PER_TASK)
            writer.partitionBy("delivery").mode("overwrite").parquet(
                f"{staging_dir}/{name}"
            )
            files.mark_complete(spark, f"{staging_dir}/{name}")

    # Each task writes directly to one open file per batch. If it reached the concurrent writer
    # limit, it would fall back to buffering and sorting all of its input.
    num_batches = len(cutoffs) + 1
    with session_settings(spark, {OPEN_FILES: str(num_batches + 1)}):
        run_concurrently(spark, [partial(stage_table, name) for name in tables])
    for batch_index in range(num_batches):
        for name in tables:
            batch_path = f"{staging_dir}/{name}/delivery={batch_index}"
            if files.exists(spark, batch_path):
                files.move(
                    spark, batch_path, f"{landing.folder(name)}/replay-{batch_index}"
                )
        yield batch_index
