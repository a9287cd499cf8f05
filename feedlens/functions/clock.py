"""Date and time expressions for ``timestamp_ntz``, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return an interval literal, truncated to whole seconds."""
    return F.expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def floor_to_quarter_hour(time_col: str = "time") -> Column:
    """Round ``time_col`` down to the start of its 15-minute window."""
    return F.window(time_col, "15 minutes")["start"]


def time_of_day(time_col: str) -> Column:
    """Format the time of day as ``HH:mm``."""
    return F.format_string("%02d:%02d", F.hour(time_col), F.minute(time_col))


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday: 1 for Monday through 7 for Sunday."""
    return F.weekday(date_col) + 1


def interval_to_seconds(duration: Column) -> Column:
    """Convert an interval to seconds, rounding down."""
    return F.floor(duration.cast("decimal(24,6)")).cast("long")


def ntz_to_timestamp(time_col: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, with second precision.

    Watermarks do not support ``timestamp_ntz``.
    """
    return F.timestamp_seconds((time_col - timestamp_ntz_lit(EPOCH)).cast("long"))


def timestamp_to_ntz(time_col: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of ``ntz_to_timestamp``."""
    return timestamp_ntz_lit(EPOCH) + F.unix_seconds(time_col).cast("interval second")
