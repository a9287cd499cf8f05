"""Date ranges and 15-minute bucket ranges. Entry points pass the current time to jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

DAY = timedelta(days=1)
QUARTER_HOUR = timedelta(minutes=15)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the log timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def quarter_hour_start(ts: datetime) -> datetime:
    """Floor ``ts`` to the start of its 15-minute bucket."""
    return ts - (ts - start_of_day(ts.date())) % QUARTER_HOUR


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    @classmethod
    def before(cls, run_date: date, days: int | None = None) -> Period:
        """Return the last ``days`` complete days before ``run_date``, or all of them if omitted."""
        return cls(None if days is None else run_date - days * DAY, run_date - DAY)

    @classmethod
    def lookback(cls, run_date: date, days: int) -> Period:
        """Return the ``days`` days before ``run_date`` plus the incomplete ``run_date`` itself."""
        return cls(run_date - days * DAY, run_date)

    @classmethod
    def month_lookback(cls, run_date: date, days: int = 30) -> Period:
        """Return the period from ``days`` days before the start of the month through yesterday."""
        return cls(run_date.replace(day=1) - days * DAY, run_date - DAY)

    @property
    def days(self) -> list[date]:
        """All dates in the period, in ascending order. Both ends must be bounded."""
        if self.first is None or self.last is None:
            raise ValueError(f"{self} has an open end")
        return [self.first + n * DAY for n in range((self.last - self.first).days + 1)]


@dataclass(frozen=True)
class QuarterHourRange:
    """Clock-aligned 15-minute buckets from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def closed(cls, since: date, now: datetime) -> QuarterHourRange:
        """Return the buckets that start on or after ``since`` and have ended by ``now``."""
        return cls(start_of_day(since), quarter_hour_start(now))

    @classmethod
    def since_yesterday(cls, now: datetime) -> QuarterHourRange:
        """Return the anomaly check's lookback: all closed buckets since the start of yesterday."""
        return cls.closed(now.date() - DAY, now)

    @property
    def count(self) -> int:
        """The number of buckets in the range."""
        return max(0, (self.end - self.start) // QUARTER_HOUR)
