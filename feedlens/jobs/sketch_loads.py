"""Maintain one distinct-user sketch per service, source and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.operators import sketches
from feedlens.operators.events import filter_by_period, filter_by_dates
from feedlens.periods import Period
from feedlens.sources.arrivals import days_with_arrivals
from feedlens.sources.tables import DailyTable

SKETCH_SCHEMA = {
    "service": "string",
    "source": "string",
    "date": "date",
    "sketch": "binary",
}


def update_sketches(events: DataFrame, output: str, period: Period) -> DataFrame:
    """Rebuild sketches for days in ``period`` with new or late data; return all its sketches."""
    table = DailyTable(
        events.sparkSession, f"{output}/daily_sketches", SKETCH_SCHEMA, "date"
    )
    with days_with_arrivals(events, period, f"{output}/marks/daily_sketches") as days:
        table.overwrite(sketches.build_daily_sketches(filter_by_dates(events, days)))
    return filter_by_period(table.read(), period)
