"""Locale-independent text formatting for reports and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.numbers import round_half_even

MISSING = "n/a"


def _fill_missing(value: Column, formatted: Column) -> Column:
    return F.when(value.isNull(), MISSING).otherwise(formatted)


def format_number(value: Column) -> Column:
    """Format a number with thousands separators and up to four decimals, e.g. 12,045 or 0.2113."""
    return _fill_missing(
        value, F.call_function("format_number", value, F.lit("#,##0.####"))
    )


def format_decimal(value: Column, digits: int) -> Column:
    """Format a number with exactly ``digits`` decimals."""
    return _fill_missing(
        value, F.format_string(f"%.{digits}f", round_half_even(value, digits))
    )


def format_percent(percent: Column, digits: int, *, signed: bool = False) -> Column:
    """Format a percentage, e.g. 6.2% or +1.25%."""
    pattern = f"%{'+' if signed else ''}.{digits}f%%"
    return _fill_missing(
        percent, F.format_string(pattern, round_half_even(percent, digits))
    )


def render_template(template: str, fields: dict[str, Column]) -> Column:
    """Substitute string columns for the ``{name}`` placeholders in ``template``."""
    placeholders = {
        name: f"%{position}$s" for position, name in enumerate(fields, start=1)
    }
    return F.format_string(
        template.replace("%", "%%").format(**placeholders), *fields.values()
    )


def message_columns(template: str, fields: dict[str, Column]) -> list[Column]:
    """Return the rendered ``message`` column and a ``fields`` map of its template values."""
    pairs = [column for name, text in fields.items() for column in (F.lit(name), text)]
    return [
        render_template(template, fields).alias("message"),
        F.create_map(*pairs).alias("fields"),
    ]
