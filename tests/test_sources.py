from __future__ import annotations

import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedlens import session
from feedlens.sources.inputs import read_feed, read_table
from feedlens.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, SchemaError
from feedlens.sources.tables import replace_table
from feedlens.sources.tsv import read_tsv, write_tsv
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    to_datetime,
    make_feed_df,
    make_df,
    collect_sorted_tuples,
    view,
)


def test_schema_error_lists_missing_and_mistyped_columns(spark, output):
    feed_df = make_feed_df(spark, [view(1, "2023-10-19")])
    invalid_df = feed_df.drop("os").withColumn(
        "user_id", F.col("user_id").cast("string")
    )
    invalid_df.write.parquet(f"{output}/feed_actions.parquet")
    with pytest.raises(
        SchemaError, match="user_id is string, not bigint; os is missing"
    ):
        read_feed(spark, output)


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_timestamps_are_read_as_utc(spark, output, encoding):
    timestamp_col = F.lit("2023-10-19 23:30:00Z").cast("timestamp")
    feed_df = make_feed_df(spark, [view(1, "2023-10-19")]).withColumn(
        "time", timestamp_col
    )
    with session.session_settings(
        spark, {"spark.sql.parquet.outputTimestampType": encoding}
    ):
        feed_df.write.parquet(f"{output}/feed_actions.parquet")
    assert collect_sorted_tuples(read_feed(spark, output), "time") == [
        (to_datetime("2023-10-19 23:30"),)
    ]


def test_tsv_round_trip_preserves_values(spark, output):
    texts = [
        *filter(None, EDGE_CASE_STRINGS),
        "",
        '"',
        '""',
        "\r",
        "\t",
        "end\\",
        "text",
        "NULL",
    ]
    df = make_df(
        spark, "text string, n bigint", [(text, n) for n, text in enumerate(texts)]
    )
    write_tsv(df, output)
    assert collect_sorted_tuples(
        read_tsv(spark, output, dict(df.dtypes))
    ) == collect_sorted_tuples(df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, output):
    skewed_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS noise", "if(id % 100 = 0, 'cold', 'hot') AS key"
    )
    original_conf = spark.conf.getAll
    assert replace_table(skewed_df, output, partition_by="key").count() == 1_000_000
    hot_file_count, cold_file_count = (
        len([*Path(output).glob(f"key={key}/*.parquet")]) for key in ("hot", "cold")
    )
    assert (hot_file_count >= 4, cold_file_count) == (True, 1)
    assert spark.conf.getAll == original_conf


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    def make_cluster_session_stub(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert session.new_scratch_path(
        make_cluster_session_stub("hdfs:///shared/")
    ).startswith("hdfs:///shared/feedlens-")
    assert session.new_scratch_path(spark) != session.new_scratch_path(spark)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(make_cluster_session_stub(None))
