"""Bitmaps of a user's active days, with one bit per day of a period.

A bitmap fits in a fixed-width aggregation buffer, so a user's activity is aggregated map-side and
shuffled as one row instead of one row per day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.periods import Period

WORD_BITS = 64


@dataclass(frozen=True)
class DayBitmap:
    """Builds and queries the ``days`` bitmap column: an array of 64-bit words covering ``period``."""

    period: Period

    @property
    def length(self) -> int:
        """The number of days in the period."""
        return len(self.period.days)

    @property
    def _words(self) -> range:
        return range(-(-self.length // WORD_BITS))

    def position(self, date_col: Column | str) -> Column:
        """Return the bit position of ``date_col``: its offset in days from the period start."""
        return F.datediff(date_col, F.lit(self.period.first))

    def gather(self, date_col: str = "date") -> Column:
        """Aggregate a date column into a bitmap, ignoring dates outside the period."""
        position = self.position(date_col)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), position % WORD_BITS)
        word_bounds = [
            (word * WORD_BITS, min((word + 1) * WORD_BITS, self.length) - 1)
            for word in self._words
        ]
        words = [
            F.bit_or(F.when(position.between(*bounds), mask).otherwise(0))
            for bounds in word_bounds
        ]
        return F.array(*words).alias("days")

    def union(self, bitmap: Column) -> Column:
        """Aggregate bitmaps with bitwise OR."""
        return F.array(*[F.bit_or(bitmap[word]) for word in self._words]).alias("days")

    def holds(self, position: Column) -> Column:
        """Return whether the bit at ``position`` is set."""
        return (
            F.getbit(
                F.col("days")[(position / WORD_BITS).cast("int")], position % WORD_BITS
            )
            == 1
        )

    def holds_day(self, day: date) -> Column:
        """Return whether the bitmap contains ``day``."""
        return self.holds(F.lit((day - self.period.first).days))

    def size(self) -> Column:
        """Count the days set in the bitmap."""
        return sum(F.bit_count(F.col("days")[word]) for word in self._words).cast(
            "long"
        )
