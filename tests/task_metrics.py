"""Collect per-task input, shuffle, output and peak memory metrics from Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    rows_shuffled: int
    rows_written: int
    peak_bytes: int
    rows_fetched: int
    rows_read: int


def _parse_task_metrics(metrics: dict[str, Any]) -> Task:
    return Task(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Input Metrics"]["Records Read"],
    )


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Record metrics for the tasks run inside the ``with`` block.

    The yielded list is populated only after the block exits. The event log is written to ``folder``.
    """
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    tasks: list[Task] = []
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    tasks.extend(
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    )
