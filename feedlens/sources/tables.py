"""Parquet tables with idempotent writes, so that retries cannot duplicate data.

``replace_table`` overwrites a whole table, ``DailyTable`` overwrites date partitions, and
``AppendOnlyTable`` appends rows. Each table expects one writer at a time.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.numbers import sum_columns
from feedlens.session import materialize, session_settings, run_concurrently
from feedlens.sources import files
from feedlens.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df

log = logging.getLogger(__name__)

# Per-file overhead dominates when writing small partitions, so avoid coalescing them into one task.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
FOLD_AFTER = 16


class IntegrityError(RuntimeError):
    """Raised when a table fails post-write validation."""


def _write_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], scope: str
) -> None:
    """Overwrite the partitions in ``df`` (scope ``dynamic``) or all partitions (``static``).

    Rebalancing splits a large partition across tasks and writes a small one as a single file.
    """
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        writer = df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.option("partitionOverwriteMode", scope).mode("overwrite").parquet(path)
    log.info("Wrote partitions of %s", path)


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    if partition_by:
        _write_partitions(df, path, [partition_by], "static")
    else:
        df.write.mode("overwrite").parquet(path)
        log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_tables(
    spark: SparkSession, output: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and overwrite independent tables under ``output`` concurrently."""

    def write_table(name: str) -> DataFrame:
        return replace_table(builders[name](), f"{output}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write_table, name) for name in builders]),
        )
    )


def collect_partition_values(df: DataFrame, column: str) -> list[Any]:
    """Return the sorted distinct values of a partition column, such as the dates in a batch."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``key``, whose values are dates, numbers or path-safe strings."""

    spark: SparkSession
    path: str
    schema: Schema
    key: str

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        files.make_dirs(self.spark, self.path)

    def read(self, keys: Collection[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        return self._scan(self.schema, keys)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        _write_partitions(
            conform_to_schema(df, self.schema), self.path, [self.key], "dynamic"
        )

    def _stored_keys(self) -> list[str]:
        return files.list_partition_values(self.spark, self.path, self.key)

    def _folder(self, key: Any) -> str:
        return f"{self.path}/{self.key}={key}"

    def _scan(self, schema: Schema, keys: Collection[Any] | None) -> DataFrame:
        stored_keys = set(self._stored_keys())
        selected_keys = (
            stored_keys if keys is None else stored_keys & {str(key) for key in keys}
        )
        if selected_keys and selected_keys == stored_keys:
            return self._open(schema, [self.path])
        return self._open(schema, [self._folder(key) for key in sorted(selected_keys)])

    def _open(self, schema: Schema, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema)


class DailyTable(PartitionedTable):
    """A date-partitioned table whose partitions are overwritten in full."""

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        return {date.fromisoformat(value) for value in self._stored_keys()}

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, truncating those with no new rows."""
        days_to_truncate = self.days().intersection(days)
        if days_to_truncate:
            df = materialize(conform_to_schema(df, self.schema))
            days_to_truncate.difference_update(collect_partition_values(df, self.key))
        self.overwrite(df)
        for day in days_to_truncate:
            df.drop(self.key).limit(0).write.mode("overwrite").parquet(
                self._folder(day)
            )


class AppendOnlyTable(PartitionedTable):
    """An append-only table, subpartitioned by ``load_id``.

    A plain append is not idempotent and can commit leftover files from a failed job. Here,
    retrying a load with the same ID overwrites the previous attempt.
    """

    def read(
        self, keys: Collection[Any] | None = None, without: int | None = None
    ) -> DataFrame:
        """Read all or some partitions. Pass a batch's ID as ``without`` to skip its prior attempt."""
        df = self._scan({**self.schema, "load_id": "bigint"}, keys)
        return df.filter(~F.col("load_id").eqNullSafe(without)).drop("load_id")

    def has_foreign_files(self) -> bool:
        """Return whether a sample data file lies outside the ``load_id`` partition layout."""
        sample_file = files.find_data_file(self.spark, self.path)
        return sample_file is not None and "/load_id=" not in sample_file.removeprefix(
            self.path
        )

    def append(self, df: DataFrame, load_id: int | None = None) -> None:
        """Append ``df``. Streams pass their batch ID as ``load_id``; otherwise one is generated."""
        self._write(df, time.time_ns() if load_id is None else load_id, "dynamic")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` as a single load."""
        self._write(df, 0, "static")

    def _write(self, df: DataFrame, load_id: int, scope: str) -> None:
        load_df = conform_to_schema(df, self.schema).withColumn(
            "load_id", F.lit(load_id)
        )
        _write_partitions(load_df, self.path, [self.key, "load_id"], scope)


class CompactingTable(AppendOnlyTable):
    """An append-only table of streaming counts, compacted to limit the loads read per partition.

    Load ``-n`` is a snapshot with the sums of all loads before ``n``. Once it is marked complete,
    the loads and snapshots that it supersedes are no longer read and can safely expire.
    """

    def fold(self, keys: Collection[Any], batch_id: int, counts: Sequence[str]) -> None:
        """Compact each given partition with at least ``FOLD_AFTER`` active loads before a batch."""
        keys_to_compact = [
            key for key in keys if len(self._live(key) - {batch_id}) >= FOLD_AFTER
        ]
        if keys_to_compact:
            df = self.read(keys_to_compact, without=batch_id)
            self.append(
                df.groupBy(*df.drop(*counts).columns).agg(*sum_columns(*counts)),
                -batch_id,
            )
            for key in keys_to_compact:
                files.mark_complete(self.spark, self._load(key, -batch_id))

    def _load(self, key: Any, load_id: int) -> str:
        return f"{self._folder(key)}/load_id={load_id}"

    def _live(self, key: Any) -> set[int]:
        load_ids = sorted(
            map(
                int,
                files.list_partition_values(self.spark, self._folder(key), "load_id"),
            )
        )
        snapshot_ids = (
            n
            for n in load_ids
            if n < 0 and files.is_complete(self.spark, self._load(key, n))
        )
        snapshot_id = next(snapshot_ids, 0)
        return {n for n in load_ids if n == snapshot_id or n >= -snapshot_id}

    def _scan(self, schema: Schema, keys: Collection[Any] | None) -> DataFrame:
        selected_keys = self._stored_keys() if keys is None else keys
        return self._open(
            schema,
            [self._load(key, n) for key in selected_keys for n in self._live(key)],
        )
