"""The landing zone where collectors write Parquet files, with one directory per table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedlens.operators.events import union_logs
from feedlens.operators.spines import build_quarter_hour_spine
from feedlens.periods import (
    QUARTER_HOUR,
    QuarterHourRange,
    start_of_day,
    quarter_hour_start,
)
from feedlens.session import STATE_STORE_SETTINGS, session_settings
from feedlens.sources import files, schemas
from feedlens.streaming.sizing import SHUFFLE_PARTITIONS, small_task_conf

CLOCK = "clock"
CLOCK_FORMAT = "%Y%m%dT%H%M"
# By default, Spark skips files a week older than the newest, such as a collector's backlog.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """Streaming sources for a landing zone. ``max_files`` limits the files per micro-batch.

    A query's shuffle ``partitions`` are fixed on its first run, and each adds overhead to every
    batch. The default is one per core, capped at the session's shuffle partition count.
    """

    spark: SparkSession
    path: str
    max_files: int | None = None
    partitions: int | None = None

    def folder(self, table: str) -> str:
        """Return a table's landing directory, creating it if needed."""
        files.make_dirs(self.spark, f"{self.path}/{table}")
        return f"{self.path}/{table}"

    def stream(self, table: str) -> DataFrame:
        """Read a table's files as a stream, using its declared schema."""
        return self._stream(table, schemas.SCHEMAS[table])

    def events(self) -> DataFrame:
        """Return the union of the feed and message logs as a stream."""
        return union_logs(
            self.stream(schemas.FEED_ACTIONS), self.stream(schemas.MESSAGE_ACTIONS)
        )

    def clock(self) -> DataFrame:
        """Stream the heartbeats written by ``advance_clock``: one ``ts`` per started quarter-hour."""
        return self._stream(CLOCK, {"ts": "timestamp_ntz"})

    def advance_clock(self, since: date, now: datetime) -> None:
        """Write heartbeats to signal that all rows loaded before ``now`` have arrived.

        A watermark only advances on new rows, so heartbeats advance it while the logs are idle.
        """
        clock_dir = self.folder(CLOCK)
        end_times = files.list_partition_values(self.spark, clock_dir, "until")
        start = (
            datetime.strptime(max(end_times), CLOCK_FORMAT)
            if end_times
            else start_of_day(since)
        )
        pending_range = QuarterHourRange(start, quarter_hour_start(now) + QUARTER_HOUR)
        if pending_range.count:
            partition_name = f"until={pending_range.end:{CLOCK_FORMAT}}"
            staging_path = f"{self.path}/staging/{CLOCK}/{partition_name}"
            build_quarter_hour_spine(self.spark, pending_range).write.mode(
                "overwrite"
            ).parquet(staging_path)
            files.move(self.spark, staging_path, f"{clock_dir}/{partition_name}")

    def drain(self, writer: DataStreamWriter) -> None:
        """Process all available data, then stop. The next call resumes from the checkpoint.

        State is stored on executor disks rather than on the heap (Spark's default), unless the
        session configures its own state store. A query's state store is fixed on its first run.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = self.partitions or min(
            num_cores, int(self.spark.conf.get(SHUFFLE_PARTITIONS))
        )
        state_conf = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        }
        # A query copies the config at startup, but each batch sizes file splits from this session's.
        with session_settings(self.spark, small_task_conf(self.spark)):
            with session_settings(
                self.spark, {SHUFFLE_PARTITIONS: str(num_partitions), **state_conf}
            ):
                query = writer.trigger(availableNow=True).start()
            query.awaitTermination()

    def _stream(self, table: str, schema: schemas.Schema) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.to_ddl(schema))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
        return reader.parquet(self.folder(table))


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per micro-batch and checkpoints under ``output``.

    On restart, an uncommitted batch is replayed with the same ID and the same rows.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output}/streams/{name}/progress"
    )
    return writer.foreachBatch(process_batch)
