"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.events import union_logs
from feedlens.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, SCHEMAS, to_ddl

Record = dict[str, Any]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_PROFILE = {"gender": 0, "age": 20, "os": "iOS", "source": "ads"}


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def to_datetime(value: str | datetime) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def _make_event(
    user: int, time: str | datetime, defaults: Record, fields: Record
) -> Record:
    row = {
        "user_id": user,
        "time": to_datetime(time),
        **DEFAULT_PROFILE,
        **defaults,
        **fields,
    }
    return {**row, "loaded_at": to_datetime(row.get("loaded_at", time))}


def view(user: int, time: str | datetime, **fields: Any) -> Record:
    return _make_event(
        user, time, {"post_id": 1, "action": "view", "exp_group": 1}, fields
    )


def like(user: int, time: str | datetime, **fields: Any) -> Record:
    return view(user, time, action="like", **fields)


def message(
    user: int, receiver: int | None, time: str | datetime, **fields: Any
) -> Record:
    return _make_event(user, time, {"receiver_id": receiver}, fields)


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Record]) -> pa.Table:
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, value double"``."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    arrow_table = make_arrow_table(schema, [dict(zip(schema, row)) for row in rows])
    return spark.createDataFrame(arrow_table, schema_ddl)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS[table_name], rows), to_ddl(SCHEMAS[table_name])
    )


def make_feed_df(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return make_input_df(spark, FEED_ACTIONS, rows)


def make_messages_df(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return make_input_df(spark, MESSAGE_ACTIONS, rows)


def make_events_df(
    spark: SparkSession,
    feed_rows: Iterable[Record],
    message_rows: Iterable[Record] = (),
) -> DataFrame:
    return union_logs(
        make_feed_df(spark, feed_rows), make_messages_df(spark, message_rows)
    )


def write_inputs(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def records(df: DataFrame) -> list[Record]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def query_duckdb(data_dir: str, sql: str) -> list[Record]:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _nulls_first_key(values: Iterable[Any]) -> list[tuple]:
    return [(value is not None, value) for value in values]


def _sort_records(rows: list[Record], sort_columns: list[str]) -> list[Record]:
    return sorted(
        rows, key=lambda row: _nulls_first_key(row[name] for name in sort_columns)
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        records(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    sort_columns = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], float) for row in actual)
    ]
    for left, right in zip(
        _sort_records(actual, sort_columns), _sort_records(expected, sort_columns)
    ):
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def stop_at(
    owner: type,
    method: str,
    call: int = 1,
    *,
    after: bool = False,
    error: Exception | None = None,
) -> Iterator[None]:
    """Patch a method to raise on invocation number ``call`` (1-based).

    That invocation skips the original method, or runs it before raising if ``after`` is true.
    """
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise error or SimulatedCrash

    with mock.patch.object(owner, method, inject_failure):
        yield
