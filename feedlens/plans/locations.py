"""Input and output helpers shared by the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.events import union_logs
from feedlens.session import new_scratch_path
from feedlens.sources.inputs import read_logs
from feedlens.sources.tables import replace_table


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the feed and message logs."""
    return union_logs(*read_logs(spark, data_dir))


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the shared scratch directory."""
    return output or new_scratch_path(spark)


def refresh_table(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    """Overwrite a table under the output location and read it back."""
    return replace_table(
        df, f"{resolve_output_dir(df.sparkSession, output)}/{table_name}"
    )
