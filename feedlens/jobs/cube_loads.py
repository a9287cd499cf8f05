"""Cube maintenance jobs: daily load, backfill, archive merge and restatement.

Every job overwrites whole date partitions, so retries cannot create duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.clock import interval
from feedlens.operators import cube
from feedlens.operators.events import filter_by_period, filter_by_dates
from feedlens.periods import DAY, Period
from feedlens.session import materialize
from feedlens.sources import files
from feedlens.sources.arrivals import days_with_arrivals
from feedlens.sources.tables import (
    DailyTable,
    IntegrityError,
    collect_partition_values,
    replace_table,
)
from feedlens.sources.tsv import write_tsv

log = logging.getLogger(__name__)

# The nightly load for each date runs at 23:00 the following day.
LOAD_DELAY = timedelta(days=1, hours=23)


def cube_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the cube table under ``output``, creating it if it does not exist."""
    table = DailyTable(spark, f"{output}/cube", cube.CUBE_SCHEMA, "event_date")
    table.create()
    return table


def export_path(output: str, day: date) -> str:
    """Return the path of the daily load's TSV export for ``day``."""
    return f"{output}/cube_export/{day}"


def load_days(
    events: DataFrame,
    output: str,
    days: Sequence[date],
    population: cube.Population = "both",
) -> None:
    """Compute the cube for ``days`` from both event logs and overwrite only those partitions."""
    cube_df = cube.dimension_cube(filter_by_dates(events, days), population)
    cube_table(events.sparkSession, output).replace_days(cube_df, days)


def load_yesterday(
    events: DataFrame, output: str, run_date: date, population: cube.Population = "both"
) -> None:
    """Load the day before ``run_date`` and export it as TSV."""
    day = run_date - DAY
    load_days(events, output, [day], population)
    write_tsv(
        cube_table(events.sparkSession, output).read([day]), export_path(output, day)
    )


def backfill(
    events: DataFrame,
    output: str,
    period: Period,
    days_per_step: int = 30,
    max_steps: int | None = None,
) -> list[date]:
    """Backfill the pending days of ``period`` in batches and return the days loaded.

    Progress is checkpointed only after a batch is written, so an interruption loses at most one
    batch. ``max_steps`` limits the batches per run, to split a long backfill across several runs.
    """
    spark = events.sparkSession
    progress_path = f"{output}/cube_progress"
    completed = set(files.list_partition_values(spark, progress_path, "finished"))
    pending = [day for day in period.days if str(day) not in completed]
    batches = [
        pending[i : i + days_per_step] for i in range(0, len(pending), days_per_step)
    ]
    loaded: list[date] = []
    for days in batches[:max_steps]:
        load_days(events, output, days)
        for day in days:
            files.make_dirs(spark, f"{progress_path}/finished={day}")
        loaded += days
        log.info("Backfilled %d of %d pending days", len(loaded), len(pending))
    return loaded


def import_archive(archive: DataFrame, output: str) -> None:
    """Import archived partitions that are missing from the cube, widening counters to 64 bits."""
    table = cube_table(archive.sparkSession, output)
    table.overwrite(archive.filter(~F.col("event_date").isin(list(table.days()))))


def merge_and_repair(events: DataFrame, output: str, period: Period) -> None:
    """Recompute the partitions in ``period`` and merge duplicate keys in all other partitions."""
    table = cube_table(events.sparkSession, output)
    days_to_repair = set(
        collect_partition_values(cube.repeated_keys(table.read()), "event_date")
    ) - set(period.days)
    recomputed = cube.dimension_cube(filter_by_period(events, period))
    deduplicated = cube.fold_repeated_keys(table.read(days_to_repair))
    table.replace_days(
        recomputed.unionByName(deduplicated), [*period.days, *days_to_repair]
    )
    if not cube.repeated_keys(table.read()).isEmpty():
        raise IntegrityError(f"{table.path} holds a key twice after the merge")


def _is_late_arrival(delay: timedelta) -> Column:
    return F.col("loaded_at") >= F.col("date").cast("timestamp_ntz") + interval(delay)


def load_point_in_time(
    events: DataFrame, output: str, period: Period, delay: timedelta = LOAD_DELAY
) -> None:
    """Load each missing day of ``period`` using only rows that arrived before its nightly load."""
    missing_days = sorted(
        set(period.days) - cube_table(events.sparkSession, output).days()
    )
    load_days(events.filter(~_is_late_arrival(delay)), output, missing_days)


def restate_late_days(
    events: DataFrame, output: str, period: Period, delay: timedelta = LOAD_DELAY
) -> DataFrame:
    """Restate days in ``period`` with late arrivals since the last run; return the changed rows."""
    table = cube_table(events.sparkSession, output)
    # Finding the affected days and the next high-water mark takes several passes, so materialize
    # just the late events.
    late_events = materialize(
        events.filter(_is_late_arrival(delay)).select("date", "loaded_at")
    )
    with days_with_arrivals(
        late_events, period, f"{output}/marks/cube_restatement"
    ) as days:
        comparison = cube.with_status(
            cube.dimension_cube(filter_by_dates(events, days)), table.read(days)
        )
        restated = replace_table(comparison, f"{output}/cube_restatement")
        # Late events only add data, so no partition can have become empty.
        table.overwrite(restated)
    return restated.filter(F.isnotnull("status"))
