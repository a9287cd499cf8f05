"""Arithmetic helpers that handle division by zero safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int | None) -> Column:
    """Round half to even on the scaled double, or skip rounding if ``digits`` is ``None``.

    ``round`` and ``bround`` use a double's decimal representation, so they differ from NumPy and
    most databases on values such as 23/40. Adding zero normalizes -0.0 to 0.0.
    """
    if digits is None:
        return value
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0


def safe_divide(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return round_half_even(F.try_divide(numerator, denominator), digits)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the signed percentage change, rounded to two decimals."""
    return round_half_even(safe_divide(value * 100, previous) - 100, 2)


def deviation(value: Column, baseline: Column) -> Column:
    """Return the absolute relative deviation from ``baseline``."""
    return F.abs(1 - safe_divide(value, baseline))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]
