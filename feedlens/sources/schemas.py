"""Input table schemas, declared as ordered mappings of column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = Mapping[str, str]

FEED_ACTIONS = "feed_actions"
MESSAGE_ACTIONS = "message_actions"
EVENT_LINES = "event_lines"
EXPERIMENTS = "experiments"
CUBE_ARCHIVE = "cube_archive"

SCHEMAS: dict[str, Schema] = {
    FEED_ACTIONS: {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp_ntz",
        "gender": "int",
        "age": "int",
        "os": "string",
        "source": "string",
        "exp_group": "int",
        "loaded_at": "timestamp_ntz",
    },
    MESSAGE_ACTIONS: {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp_ntz",
        "gender": "int",
        "age": "int",
        "os": "string",
        "source": "string",
        "loaded_at": "timestamp_ntz",
    },
    EVENT_LINES: {
        "line_id": "bigint",
        "file_name": "string",
        "service": "string",
        "raw_line": "string",
    },
    EXPERIMENTS: {
        "experiment_id": "bigint",
        "title": "string",
        "start_date": "date",
        "end_date": "date",
        "control_group": "int",
        "treatment_group": "int",
    },
    CUBE_ARCHIVE: {
        "event_date": "date",
        "dimension": "string",
        "dimension_value": "string",
        "views": "int",
        "likes": "int",
        "messages_received": "int",
        "messages_sent": "int",
        "users_received": "int",
        "users_sent": "int",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items()]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in schema.items()]
    return spark.range(1).selectExpr(*columns).limit(0)


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed.

    A ``timestamp`` column is accepted where ``timestamp_ntz`` is declared and is read as UTC.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for name, expected_type in SCHEMAS[table].items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] not in (
            expected_type,
            expected_type.removesuffix("_ntz"),
        ):
            errors.append(f"{name} is {actual_types[name]}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
