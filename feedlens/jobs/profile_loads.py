"""Maintain user profiles as a base snapshot plus a delta of changed users per later arrival date.

The latest arrival date may still receive rows, so its delta is never marked complete and the next
run overwrites it. Completed loads are neither recomputed from the logs nor rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import profiles
from feedlens.sources import files
from feedlens.sources.tables import collect_partition_values, replace_table

FOLD_AFTER = 14


@dataclass(frozen=True)
class _LoadDirectories:
    """Load directories, each named after the last arrival date it covers."""

    spark: SparkSession
    path: str

    def folder(self, day: date) -> str:
        return f"{self.path}/through={day}"

    def finished(self, after: date = date.min) -> list[date]:
        days = map(
            date.fromisoformat,
            files.list_partition_values(self.spark, self.path, "through"),
        )
        later_days = (day for day in days if day > after)
        return sorted(
            day for day in later_days if files.is_complete(self.spark, self.folder(day))
        )

    def write(self, partial_profiles: DataFrame, day: date, *, finished: bool) -> str:
        replace_table(profiles.merge_profiles(partial_profiles), self.folder(day))
        if finished:
            files.mark_complete(self.spark, self.folder(day))
        return self.folder(day)


def load_profiles_incrementally(
    events: DataFrame, output: str, since: date
) -> DataFrame:
    """Merge events that arrived after the last completed load and return the user profiles.

    Arrivals before ``since`` are loaded in one batch; each later date is loaded separately.
    """
    spark = events.sparkSession
    arrival_date = F.col("loaded_at").cast("date")
    snapshots, deltas = (
        _LoadDirectories(spark, f"{output}/user_profiles/{subdir}")
        for subdir in ("base", "changes")
    )
    empty_profiles = profiles.merge_profiles(
        profiles.build_partial_profiles(events.limit(0))
    )

    def read_profiles(paths: list[str]) -> DataFrame:
        return (
            spark.read.schema(empty_profiles.schema).parquet(*paths)
            if paths
            else empty_profiles
        )

    def get_arrivals_after(day: date | None) -> DataFrame:
        return events.filter(arrival_date > day) if day else events

    snapshot_days = snapshots.finished()[-1:]
    delta_days = deltas.finished(*snapshot_days)
    paths = [*map(snapshots.folder, snapshot_days), *map(deltas.folder, delta_days)]
    high_water_mark = max(snapshot_days + delta_days, default=None)
    if len(delta_days) >= FOLD_AFTER:
        paths = [snapshots.write(read_profiles(paths), high_water_mark, finished=True)]

    pending_days = collect_partition_values(
        get_arrivals_after(high_water_mark).select(arrival_date.alias("day")), "day"
    )
    num_backfill_days = sum(day < since for day in pending_days[:-1])
    for day in pending_days[max(num_backfill_days - 1, 0) :]:
        updates = profiles.build_partial_profiles(
            get_arrivals_after(high_water_mark).filter(arrival_date <= day)
        )
        paths.append(deltas.write(updates, day, finished=day != pending_days[-1]))
        high_water_mark = day
    return profiles.flatten_profiles(profiles.merge_profiles(read_profiles(paths)))
