"""Read the input tables, each stored as ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources import files, schemas


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validate a table against its declared schema, then read it with that schema.

    Without validation, a missing column would silently read as null. Logs partitioned by
    ``event_date`` keep that column to allow partition pruning.
    """
    path = f"{data_dir}/{table}.parquet"
    # Infer the schema from a single file to avoid listing the whole directory twice.
    sample_file = files.find_data_file(spark, path)
    reader = spark.read.option("basePath", path) if sample_file else spark.read
    sample_df = reader.parquet(sample_file or path)
    schemas.check_schema(table, sample_df.schema)
    partition_schema = (
        {"event_date": "date"} if ("event_date", "date") in sample_df.dtypes else {}
    )
    read_schema = {**schemas.SCHEMAS[table], **partition_schema}
    return (
        spark.read.schema(schemas.to_ddl(read_schema))
        .parquet(path)
        .select(*read_schema)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log, with one row per view or like."""
    return read_table(spark, data_dir, schemas.FEED_ACTIONS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, with one row per message."""
    return read_table(spark, data_dir, schemas.MESSAGE_ACTIONS)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log."""
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiment registry, with one row per control/treatment comparison."""
    return read_table(spark, data_dir, schemas.EXPERIMENTS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated TSV exports, with one row per line."""
    return read_table(spark, data_dir, schemas.EVENT_LINES)


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, **parameters: Any
) -> DataFrame:
    """Run Spark SQL on the tables in ``data_dir``, binding ``parameters`` to ``:name`` markers."""
    dir_entries = files.children(spark, data_dir)
    for table in schemas.SCHEMAS:
        if f"{table}.parquet" in dir_entries:
            read_table(spark, data_dir, table).createOrReplaceTempView(table)
    return spark.sql(statement, args=parameters)
