"""Ingest raw export lines into typed tables, and copy, merge and compact the event logs."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.clock import timestamp_ntz_lit
from feedlens.functions.measures import FEED, MESSENGER, SERVICES
from feedlens.operators import log_health
from feedlens.operators.events import with_service
from feedlens.operators.export_lines import (
    FIELDS_BY_SERVICE,
    LOG_BY_SERVICE,
    accepted,
    get_new_events,
    parse_lines,
    rejected,
)
from feedlens.session import cached, materialize, run_concurrently
from feedlens.sources import files
from feedlens.sources.schemas import EVENT_LINES, SCHEMAS
from feedlens.sources.tables import (
    IntegrityError,
    AppendOnlyTable,
    collect_partition_values,
    replace_table,
)

# Partition the quarantine by blocks of 2**24 line ids, since an invalid line may have no date.
ID_BLOCK_BITS = 24
FOLDED_ROWS_PER_TASK = 400_000

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def _with_event_date(log: DataFrame) -> DataFrame:
    return log.withColumn("event_date", F.col("time").cast("date"))


def _cached_parsed_lines(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Parse and cache ``lines`` for a ``with`` block. Only rejected rows retain ``raw_line``."""
    return cached(
        parse_lines(lines).withColumn(
            "raw_line", F.when(F.isnotnull("reason"), F.col("raw_line"))
        )
    )


def _get_quarantine_rows(parsed: DataFrame) -> DataFrame:
    return rejected(parsed).withColumn(
        "id_block", F.shiftright("line_id", ID_BLOCK_BITS)
    )


def _insert_new_lines(
    table: AppendOnlyTable, lines: DataFrame, load_id: int | None = None
) -> DataFrame:
    """Insert lines missing from ``table`` and return the stored ids in the input's id range.

    Reads are pruned to the partitions and ``line_id`` range covered by ``lines``.
    """
    bounds = lines.agg(F.collect_set(table.key), F.min("line_id"), F.max("line_id"))
    partition_values, min_id, max_id = bounds.first()

    def read_stored_ids(exclude_load_id: int | None = None) -> DataFrame:
        in_range = F.col("line_id").between(min_id, max_id)
        return (
            table.read(partition_values, exclude_load_id)
            .filter(in_range)
            .select("line_id")
        )

    table.append(
        lines.join(read_stored_ids(exclude_load_id=load_id), "line_id", "left_anti"),
        load_id,
    )
    return read_stored_ids()


class LineStore:
    """Stores export lines in a date-partitioned typed table per service, or in quarantine."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        metadata_fields = {
            "line_id": "bigint",
            "file_name": "string",
            "event_date": "date",
        }
        self.typed = {
            service: AppendOnlyTable(
                spark,
                f"{output}/{service}_events",
                metadata_fields | fields,
                "event_date",
            )
            for service, fields in FIELDS_BY_SERVICE.items()
        }
        quarantine_schema = {
            **SCHEMAS[EVENT_LINES],
            "reason": "string",
            "id_block": "bigint",
        }
        self.quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", quarantine_schema, "id_block"
        )

    def add(self, lines: DataFrame, load_id: int | None = None) -> DataFrame:
        """Parse ``lines`` once and insert the new ones.

        Return the stored ids within the partitions and id ranges covered by the input.
        """
        with _cached_parsed_lines(lines) as parsed:
            batches = [
                (table, accepted(parsed, service))
                for service, table in self.typed.items()
            ]
            batches.append((self.quarantine, _get_quarantine_rows(parsed)))
            writes = [partial(_insert_new_lines, *batch, load_id) for batch in batches]
            return reduce(_union, run_concurrently(lines.sparkSession, writes))

    def events(self) -> DataFrame:
        """Return the valid events of both services, with nulls for columns a service lacks."""
        tables = [
            with_service(table.read(), service) for service, table in self.typed.items()
        ]
        return reduce(_union, tables)

    def lines(self) -> DataFrame:
        """Return all stored lines. ``reason`` is null for valid lines."""
        return _union(self.events(), self.quarantine.read()).select(
            "line_id", "file_name", "service", "reason"
        )


def ingest_lines(lines: DataFrame, output: str) -> LineStore:
    """Insert new lines, then reconcile row counts to check that each is stored exactly once."""
    store = LineStore(lines.sparkSession, output)
    input_count = lines.count()
    stored_count = store.add(lines).join(lines, "line_id", "left_semi").count()
    if stored_count != input_count:
        raise IntegrityError(
            f"{input_count} lines were received but {stored_count} are stored"
        )
    return store


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Quarantine invalid lines, write counts by file and reason, and return all quarantined rows."""
    table = LineStore(lines.sparkSession, output).quarantine
    with cached(_get_quarantine_rows(parse_lines(lines))) as invalid:
        _insert_new_lines(table, invalid)
    quarantined = table.read()
    counts = quarantined.groupBy("file_name", "reason").agg(F.count("*").alias("lines"))
    replace_table(counts, f"{output}/quarantine_counts")
    return quarantined


def get_log_table(spark: SparkSession, output: str, service: str) -> AppendOnlyTable:
    """Return a service's log table. Other jobs can use ``output`` as their input directory."""
    table_name = LOG_BY_SERVICE[service]
    schema = {**SCHEMAS[table_name], "event_date": "date"}
    return AppendOnlyTable(
        spark, f"{output}/{table_name}.parquet", schema, "event_date"
    )


def copy_log(
    log: DataFrame, output: str, service: str, *, refresh: bool = False
) -> None:
    """Copy every row of a log. A complete copy is overwritten only if ``refresh`` is set."""
    spark = log.sparkSession
    table = get_log_table(spark, output, service)
    if table.has_foreign_files():
        raise FileExistsError(
            f"{table.path} holds a log that is not a copy; choose another output"
        )
    if refresh or not files.is_complete(spark, table.path):
        table.replace(_with_event_date(log))
        files.mark_complete(spark, table.path)


def copy_logs(
    feed: DataFrame, messages: DataFrame, output: str, *, refresh: bool = False
) -> None:
    """Run ``copy_log`` concurrently for the feed and messenger logs."""
    logs = {FEED: feed, MESSENGER: messages}
    copy_tasks = [
        partial(copy_log, log, output, service, refresh=refresh)
        for service, log in logs.items()
    ]
    run_concurrently(feed.sparkSession, copy_tasks)


def count_rows_per_day(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Count the rows of the copied logs by service and date, aliasing the count as ``name``."""
    logs = [
        with_service(get_log_table(spark, output, service).read(), service)
        for service in SERVICES
    ]
    return (
        reduce(_union, logs)
        .groupBy("service", "event_date")
        .agg(F.count("*").alias(name))
    )


def merged_logs_path(output: str) -> str:
    """Return the path of the logs merged with re-sent events, separate from the plain copies."""
    return f"{output}/merged"


def merge_lines(lines: DataFrame, output: str, now: datetime) -> DataFrame:
    """Insert new events into the merged logs and return daily row counts.

    Inserted rows have ``loaded_at`` set to ``now``. Only the dates present in ``lines`` are compared.
    """
    spark = lines.sparkSession
    merged_path = merged_logs_path(output)

    def insert_new_events(parsed: DataFrame, service: str) -> None:
        events = accepted(parsed, service)
        table = get_log_table(spark, merged_path, service)
        new_events = get_new_events(
            table.read(collect_partition_values(events, "event_date")), events, service
        )
        table.append(
            _with_event_date(new_events).withColumn("loaded_at", timestamp_ntz_lit(now))
        )

    counts_before = materialize(count_rows_per_day(spark, merged_path, "rows_before"))
    with _cached_parsed_lines(lines) as parsed:
        _insert_new_lines(
            LineStore(spark, output).quarantine, _get_quarantine_rows(parsed)
        )
        run_concurrently(
            spark, [partial(insert_new_events, parsed, service) for service in SERVICES]
        )
    counts_after = materialize(count_rows_per_day(spark, merged_path, "rows_after"))
    daily_counts = counts_after.join(
        counts_before, ["service", "event_date"], "left"
    ).fillna(0, ["rows_before"])
    rows_inserted = (F.col("rows_after") - F.col("rows_before")).alias("rows_inserted")
    return daily_counts.select(
        "service", "event_date", "rows_before", rows_inserted, "rows_after"
    )


def compact_feed(feed: DataFrame, output: str) -> DataFrame:
    """Deduplicate the feed, write it partitioned by date, and verify that no rows were lost.

    Almost all rows are distinct events, so each aggregation task holds nearly its entire input in
    memory. To bound this, first repartition by event key, scaling the partition count with feed size.
    """
    input_count = feed.count()
    parallelism = feed.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(input_count / FOLDED_ROWS_PER_TASK))
    deduplicated = log_health.deduplicate_events(
        feed.repartition(num_partitions, *FIELDS_BY_SERVICE[FEED])
    )
    compacted = replace_table(
        deduplicated, f"{output}/feed_compacted", partition_by="event_date"
    )
    total_copies = compacted.agg(F.sum("copies")).first()[0] or 0
    if total_copies != input_count:
        raise IntegrityError(
            f"The feed has {input_count} rows but its copies add up to {total_copies}"
        )
    return compacted
