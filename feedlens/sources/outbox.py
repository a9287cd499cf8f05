"""Outbox of rendered messages, each linked to the chart data it was published with."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.schemas import conform_to_schema, to_ddl
from feedlens.sources.tables import AppendOnlyTable, collect_partition_values

KEY_SCHEMA = {"kind": "string", "period": "timestamp_ntz", "subject": "string"}
SCHEMA = {
    **KEY_SCHEMA,
    "message": "string",
    "fields": "map<string,string>",
    "chart": "string",
}
# Daily chart points are timestamped at midnight. Only alert charts have bands (bottom and top).
CHART_POINT_SCHEMA = {
    **dict.fromkeys(["service", "metric"], "string"),
    "ts": "timestamp_ntz",
    "month": "int",
    **dict.fromkeys(["value", "bottom", "top"], "double"),
}
DELIVERED_SCHEMA = {**SCHEMA, "points": f"array<struct<{to_ddl(CHART_POINT_SCHEMA)}>>"}


class Outbox:
    """Append-only message store that keeps the first message per kind, period and subject.

    A message's ``chart`` is the path to its chart data, relative to the output directory. Each
    publish attempt first writes to a new directory, so retries never overwrite a published chart.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self._table = AppendOnlyTable(spark, f"{output}/outbox", SCHEMA, "kind")

    def read(self, kind: str) -> DataFrame:
        """Read the published messages of the given kind."""
        return self._table.read([kind])

    def publish(self, kind: str, messages_df: DataFrame, points_df: DataFrame) -> None:
        """Append unpublished messages and write the chart points for their period and subject."""
        published_df = self.read(kind)
        chart_path = f"charts/{kind}/{uuid.uuid4().hex}"
        metadata_cols = {"kind": F.lit(kind), "chart": F.lit(chart_path)}
        incoming_df = conform_to_schema(messages_df.withColumns(metadata_cols), SCHEMA)
        new_messages_df = incoming_df.join(published_df, list(KEY_SCHEMA), "left_anti")
        if new_messages_df.isEmpty():
            return
        missing_band_cols = {
            name: F.lit(None)
            for name in ("bottom", "top")
            if name not in points_df.columns
        }
        enriched_df = points_df.withColumns(
            {**metadata_cols, **missing_band_cols, "month": F.month("ts")}
        )
        new_points_df = conform_to_schema(
            enriched_df, KEY_SCHEMA | CHART_POINT_SCHEMA
        ).join(published_df, list(KEY_SCHEMA), "left_anti")
        new_points_df.write.parquet(f"{self._output}/{chart_path}")
        self._table.append(new_messages_df)

    def with_points(self, messages_df: DataFrame) -> DataFrame:
        """Add a ``points`` array to published messages. Each chart covers only a few days."""
        chart_dirs = [
            f"{self._output}/{chart}"
            for chart in collect_partition_values(messages_df, "chart")
        ]
        charts_df = (
            self._spark.read.schema(to_ddl(KEY_SCHEMA | CHART_POINT_SCHEMA))
            .parquet(*chart_dirs)
            .groupBy(*KEY_SCHEMA)
            .agg(
                F.sort_array(F.collect_list(F.struct(*CHART_POINT_SCHEMA))).alias(
                    "points"
                )
            )
        )
        joined_df = messages_df.join(charts_df, list(KEY_SCHEMA), "left")
        return joined_df.withColumn("points", F.coalesce("points", F.array()))

    def deliver(self, destination: str) -> DataFrame:
        """Append pending messages to ``destination`` and return all delivered messages.

        A message and its chart share one row, so they are delivered atomically.
        """
        delivered_table = AppendOnlyTable(
            self._spark, destination, DELIVERED_SCHEMA, "kind"
        )
        pending_df = self._table.read().join(
            delivered_table.read(), list(KEY_SCHEMA), "left_anti"
        )
        if not pending_df.isEmpty():
            delivered_table.append(self.with_points(pending_df))
        return delivered_table.read()
