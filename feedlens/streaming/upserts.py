"""Streaming upserts that accept arbitrarily late data.

This state cannot be bounded by a watermark. It is kept in Spark's state store, which
``LandingZone.drain`` puts on executor disks, so a batch reads and writes only its own keys. Each
job then overwrites the output partitions that changed. Batch processing is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedlens.functions.measures import (
    CTR_DIGITS,
    LIKE,
    SERVICES,
    SOURCES,
    VIEW,
    ctr,
    view_and_like_counts,
)
from feedlens.functions.numbers import sum_columns
from feedlens.jobs.cube_loads import cube_table
from feedlens.jobs.ingest import LineStore
from feedlens.operators import cube, registry, retention, stats
from feedlens.operators.events import with_date
from feedlens.operators.spines import explode_records
from feedlens.periods import Period
from feedlens.session import cached, materialize, session_settings, run_concurrently
from feedlens.sources.schemas import EVENT_LINES, FEED_ACTIONS
from feedlens.sources.tables import (
    DailyTable,
    CompactingTable,
    AppendOnlyTable,
    PartitionedTable,
    collect_partition_values,
    replace_table,
)
from feedlens.streaming.landing import LandingZone, for_each_batch
from feedlens.streaming.sizing import (
    ROWS_PER_TASK,
    UNMERGED,
    estimated_rows,
    shuffle_partitions_conf,
)

KPI_SCHEMA = {
    "date": "date",
    **dict.fromkeys(["dau", "posts", "views", "likes"], "bigint"),
    "ctr": "double",
}
ARM_SCHEMA = {
    "experiment_id": "bigint",
    "side": "string",
    **dict.fromkeys(["users", "likes", "views"], "bigint"),
    "pooled_ctr": "double",
}
COHORT_CELL_SCHEMA = {
    "source": "string",
    "start_date": "date",
    "date": "date",
    "cohort_size": "bigint",
    "active_users": "bigint",
    "retention_rate": "double",
}


def kpi_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the table of daily feed KPIs."""
    return DailyTable(spark, f"{output}/daily_kpis", KPI_SCHEMA, "date")


def arm_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of running totals per experiment arm."""
    return PartitionedTable(
        spark, f"{output}/experiment_arms", ARM_SCHEMA, "experiment_id"
    )


def audience_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return the table of users active in both services on the same day."""
    return AppendOnlyTable(
        spark, f"{output}/audience_both", {"date": "date", "user_id": "bigint"}, "date"
    )


def _cohort_cell_table(spark: SparkSession, output: str) -> DailyTable:
    return DailyTable(spark, f"{output}/cohort_cells", COHORT_CELL_SCHEMA, "start_date")


def read_cohort_cells(spark: SparkSession, output: str, period: Period) -> DataFrame:
    """Read the retention cells for cohorts that start within ``period``, through its last day."""
    return (
        _cohort_cell_table(spark, output)
        .read(period.days)
        .filter(F.col("date") <= period.last)
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the batch where it first appears.

    Streaming ``dropDuplicates`` has no map-side combine, so each task deduplicates before the
    shuffle. Otherwise, all events for a hot key would go to one task. This step buffers a bounded
    number of rows at a time, and each row it removes saves a state store lookup.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, num_rows = [batch], batch.num_rows
            while (
                num_rows < ROWS_PER_TASK
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
                num_rows += next_batch.num_rows
            grouped = pa.Table.from_batches(buffer).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def _build_update_writer(
    aggregated_df: DataFrame,
    output: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an update-mode writer that passes each batch's updated aggregates to ``write_batch``."""
    return for_each_batch(aggregated_df, output, name, write_batch).outputMode("update")


def keep_daily_kpis(landing: LandingZone, output: str) -> DataStreamWriter:
    """Incrementally update the exact DAU, posts, views, likes and CTR for each date."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        kpi_table(batch_df.sparkSession, output).overwrite(
            batch_df.withColumn("ctr", ctr(CTR_DIGITS))
        )

    feed_df = with_date(landing.stream(FEED_ACTIONS))
    distinct_cols = {"dau": "user_id", "posts": "post_id"}
    records = [
        {"kind": metric, "member": F.col(column)}
        for metric, column in distinct_cols.items()
    ]
    distinct_ids_df = _deduplicate_stream(
        feed_df.select("date", explode_records(records)).filter("member IS NOT NULL")
    )
    distinct_counts = [
        F.count_if(F.col("kind") == metric).alias(metric) for metric in distinct_cols
    ]
    daily_df = (
        distinct_ids_df.unionByName(
            feed_df.select("date", "action"), allowMissingColumns=True
        )
        .groupBy("date")
        .agg(*distinct_counts, *view_and_like_counts())
    )
    return _build_update_writer(daily_df, output, "day_totals", write_batch)


def keep_experiment_arms(
    landing: LandingZone, output: str, experiments: DataFrame
) -> DataStreamWriter:
    """Incrementally update users, likes, views and pooled CTR for both arms of each experiment.

    Each event is assigned once, on arrival, so register an experiment before it starts.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        arms_df = batch_df.select("experiment_id", F.inline("sides")).filter(
            F.col("users") > 0
        )
        arm_table(batch_df.sparkSession, output).overwrite(
            arms_df.withColumn("pooled_ctr", ctr())
        )

    assigned_df = registry.assign_events(landing.stream(FEED_ACTIONS), experiments)
    action = F.col("action")
    conditions = {
        "users": F.isnotnull("user_id"),
        "likes": action == LIKE,
        "views": action == VIEW,
    }
    arm_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *[
                F.count_if(stats.when_side(side, condition)).alias(metric)
                for metric, condition in conditions.items()
            ],
        )
        for side in stats.SIDES
    ]
    totals_df = (
        _deduplicate_stream(assigned_df.select(*registry.ARM_KEYS, "user_id"))
        .unionByName(
            assigned_df.select(*registry.ARM_KEYS, "action"), allowMissingColumns=True
        )
        .groupBy("experiment_id")
        .agg(F.array(*arm_structs).alias("sides"))
    )
    return _build_update_writer(totals_df, output, "arm_totals", write_batch)


def keep_cube(landing: LandingZone, output: str) -> DataStreamWriter:
    """Incrementally update the cube. All rows of a unit are included once it appears in both logs.

    A user-day can have too many messaging partners to fit in one state store value, so this job
    keeps its state in two compacting tables and reads only the dates affected by a batch. These
    are independent of the query's partition count, so each shuffle is sized by its row count.
    """

    def get_state_table(name: str, df: DataFrame) -> CompactingTable:
        path = f"{output}/streams/cube_days/{name}"
        return CompactingTable(df.sparkSession, path, dict(df.dtypes), "event_date")

    def merge_activity(
        activity_df: DataFrame, batch_id: int, num_new_rows: int
    ) -> None:
        spark = activity_df.sparkSession
        # This populates the cache. If it is small, the state table is filtered without a shuffle.
        affected_dates = collect_partition_values(activity_df, "event_date")
        activity_table = get_state_table("activity", activity_df)
        # Existing rows are shuffled twice: to retract their old contribution and to add the new one.
        num_rows = (
            num_new_rows
            + 2 * activity_table.read(affected_dates, without=batch_id).count()
        )
        with session_settings(spark, shuffle_partitions_conf(spark, num_rows)):
            activity_table.fold(affected_dates, batch_id, cube.ACTIVITY_COUNTS)
            user_days_df = activity_df.select(*cube.PERSON_DAY).distinct()
            previous_df = activity_table.read(affected_dates, without=batch_id).join(
                user_days_df, user_days_df.columns, "semi"
            )
            with session_settings(spark, UNMERGED):
                previous_df = materialize(previous_df)
            changes_df = cube.cube_changes(previous_df, activity_df)
            changes_table = get_state_table("changes", changes_df)
            changes_table.fold(affected_dates, batch_id, cube.COUNTERS)
            writes = [
                lambda: changes_table.append(changes_df, batch_id),
                lambda: activity_table.append(activity_df, batch_id),
            ]
            run_concurrently(spark, writes)
        cube_df = (
            changes_table.read(affected_dates)
            .groupBy(*cube.CUBE_KEY)
            .agg(*sum_columns(*cube.COUNTERS))
        )
        cube_table(spark, output).overwrite(cube_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        num_new_rows = estimated_rows(batch_df)
        totals_df = batch_df.groupBy(*cube.ACTIVITY_KEY).agg(
            *sum_columns(*cube.ACTIVITY_COUNTS)
        )
        with session_settings(
            spark, shuffle_partitions_conf(spark, num_new_rows)
        ), cached(totals_df) as activity_df:
            merge_activity(activity_df, batch_id, num_new_rows)

    return for_each_batch(
        cube.activity(landing.events()), output, "cube_days", process_batch
    )


def keep_audience_both(landing: LandingZone, output: str) -> DataStreamWriter:
    """Append each user-day as soon as it has activity in both services."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        both_services_df = batch_df.filter(F.col("count") == len(SERVICES))
        audience_table(batch_df.sparkSession, output).append(both_services_df, batch_id)

    usage_df = _deduplicate_stream(
        landing.events().select("date", "user_id", "service")
    )
    return _build_update_writer(
        usage_df.groupBy("date", "user_id").count(), output, "visits", write_batch
    )


def keep_cohort_retention(landing: LandingZone, output: str) -> DataStreamWriter:
    """Incrementally update cohort retention. A late event can move its user to an earlier cohort.

    Per-user state holds each active date with the timestamp of the batch that added it. This lets
    a batch retract its users from their previous cells and add them to their current ones.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Alternate between two copies of the counts so that a retried batch finds its input intact.
        spark = batch_df.sparkSession
        counts_path = f"{output}/streams/calendars/counts"
        counts_df = batch_df.withColumn("active_users", F.col("change"))
        if batch_id:
            previous_df = spark.read.parquet(
                f"{counts_path}/{(batch_id - 1) % 2}"
            ).filter("active_users > 0")
            counts_df = counts_df.unionByName(
                previous_df.withColumn("change", F.lit(0))
            )
        totals_df = counts_df.groupBy(*retention.COHORT_DAY_KEYS).agg(
            *sum_columns("active_users", "change")
        )
        cells_df = replace_table(totals_df, f"{counts_path}/{batch_id % 2}")
        affected_dates = collect_partition_values(
            cells_df.filter("change != 0"), "start_date"
        )
        current_df = cells_df.filter(F.col("start_date").isin(affected_dates)).filter(
            "active_users > 0"
        )
        _cohort_cell_table(spark, output).replace_days(
            retention.with_retention(current_df), affected_dates
        )

    feed_df = with_date(landing.stream(FEED_ACTIONS)).filter(
        F.col("source").isin(*SOURCES)
    )
    previous_visits = F.filter(
        "visits", lambda visit: visit["batch"] != F.current_timestamp()
    )
    change_records = [
        {"days": previous_visits["date"], "change": -1},
        {"days": F.col("visits.date"), "change": 1},
    ]
    changes_df = (
        _deduplicate_stream(feed_df.select("source", "user_id", "date"))
        .withColumn("batch", F.current_timestamp())
        .groupBy("source", "user_id")
        .agg(F.collect_list(F.struct("date", "batch")).alias("visits"))
        .select("source", explode_records(change_records))
        .withColumn("start_date", F.array_min("days"))
        .select(*retention.COHORT_KEYS, F.explode("days").alias("date"), "change")
    )
    return _build_update_writer(changes_df, output, "calendars", write_batch)


def keep_lines(landing: LandingZone, output: str) -> DataStreamWriter:
    """Route each export line to its typed table or to quarantine, exactly once.

    Redelivered lines and lines already ingested by the batch job are skipped.
    """

    def route_lines(batch_df: DataFrame, batch_id: int) -> None:
        LineStore(batch_df.sparkSession, output).add(
            batch_df.dropDuplicates(["line_id"]), batch_id
        )

    return for_each_batch(landing.stream(EVENT_LINES), output, "lines", route_lines)
