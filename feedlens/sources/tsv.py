"""Read and write TSV files with a header, for tables whose string columns contain no nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.schemas import Schema, to_ddl

# Quotes are doubled and trimming is off, so tabs, quotes, newlines and padding round-trip.
TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as TSV files, overwriting ``path``."""
    df.write.options(**TSV_OPTIONS).mode("overwrite").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files written by ``write_tsv``, failing on a malformed line or mismatched header."""
    reader = spark.read.options(
        **TSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(to_ddl(schema)).csv(path).fillna("")
