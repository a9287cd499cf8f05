"""Parse and validate lines from tab-separated event exports.

Each line contains its log's columns in schema order, excluding ``loaded_at``. Fields are not
quoted or trimmed.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.measures import ACTIONS, FEED, MESSENGER, SERVICES, in_feed
from feedlens.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, SCHEMAS

LOG_BY_SERVICE = {FEED: FEED_ACTIONS, MESSENGER: MESSAGE_ACTIONS}
FIELDS_BY_SERVICE = {
    service: {
        name: dtype for name, dtype in SCHEMAS[log].items() if name != "loaded_at"
    }
    for service, log in LOG_BY_SERVICE.items()
}
ALL_FIELDS = {**FIELDS_BY_SERVICE[FEED], **FIELDS_BY_SERVICE[MESSENGER]}
NULL_MARKER = r"\N"

# A cast alone would accept padding, a plus sign, a date without a time or the year zero.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _lookup_by_service(values: dict[str, int]) -> Column:
    """Look up the value for the row's service, returning null if there is none."""
    return F.coalesce(
        *[
            F.when(F.col("service") == service, value)
            for service, value in values.items()
        ]
    )


def _text(name: str) -> Column:
    index_by_service = {
        service: list(fields).index(name)
        for service, fields in FIELDS_BY_SERVICE.items()
        if name in fields
    }
    return F.nullif(
        F.get("parts", _lookup_by_service(index_by_service)), F.lit(NULL_MARKER)
    )


def _cast_field(name: str) -> Column:
    text = F.col(f"{name}_text")
    dtype = ALL_FIELDS[name]
    return (
        F.when(text.rlike(TYPE_PATTERNS[dtype]), text.try_cast(dtype))
        if dtype in TYPE_PATTERNS
        else text
    )


def _rejection_reason() -> Column:
    """Return the first validation rule that a line fails, or null if it is valid."""
    invalid_number_conditions = [
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
        for name, dtype in ALL_FIELDS.items()
        if TYPE_PATTERNS.get(dtype) == INTEGER_PATTERN
    ]
    field_count = _lookup_by_service(
        {service: len(fields) for service, fields in FIELDS_BY_SERVICE.items()}
    )
    return (
        F.when(~F.col("service").isin(*SERVICES), "unknown_service")
        .when(F.coalesce("raw_line", F.lit("")) == "", "empty")
        .when(F.size("parts") != field_count, "field_count")
        .when(F.col("user_id_text") == "user_id", "header")
        .when(
            F.col("user_id_text").isNull() | F.col("time_text").isNull(),
            "missing_value",
        )
        .when(reduce(or_, invalid_number_conditions), "bad_number")
        .when(F.col("time").isNull(), "bad_time")
        .when(in_feed() & ~F.coalesce("action", F.lit("")).isin(*ACTIONS), "bad_action")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields, ``event_date`` and a rejection ``reason`` (null for valid lines)."""
    # Use explode to block predicate pushdown. A filter on a regular column would be pushed below
    # the parsing and re-split the line for every rule.
    reason = F.explode(F.array(_rejection_reason())).alias("reason")
    return (
        lines_df.withColumn("parts", F.split("raw_line", "\t"))
        .withColumns({f"{name}_text": _text(name) for name in ALL_FIELDS})
        .withColumns({name: _cast_field(name) for name in ALL_FIELDS})
        .select(
            *lines_df.columns,
            *ALL_FIELDS,
            F.col("time").cast("date").alias("event_date"),
            reason,
        )
    )


def accepted(parsed_df: DataFrame, service: str) -> DataFrame:
    """Return the valid lines for ``service``."""
    return parsed_df.filter((F.col("service") == service) & F.col("reason").isNull())


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return parsed_df.filter(F.col("reason").isNotNull())


def get_new_events(log_df: DataFrame, events_df: DataFrame, service: str) -> DataFrame:
    """Return the distinct events not already in ``log_df``, matching on the service's fields.

    A single aggregation acts as a null-safe anti join and deduplicates on the map side.
    """
    fields = list(FIELDS_BY_SERVICE[service])
    incoming_df = events_df.select(*fields, F.lit(False).alias("stored"))
    return (
        incoming_df.unionByName(log_df.select(*fields, F.lit(True).alias("stored")))
        .groupBy(*fields)
        .agg(F.bool_or("stored").alias("stored"))
        .filter(~F.col("stored"))
        .drop("stored")
    )
