"""Inspect the physical plan of every write, checkpoint and collect that a job runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
ACTIONS = (
    (DataFrame, "checkpoint"),
    (DataFrame, "collect"),
    (DataFrameWriter, "parquet"),
)
WATCHED_JOB_PROPERTY = "tests.watched_job"


def find_plan_violations(plan: str) -> set[str]:
    """Return the operators in a physical plan that would not scale.

    A single-partition exchange is allowed only directly above a partial aggregate.
    """
    lines = plan.splitlines()
    exchange_inputs = [
        child for line, child in zip(lines, lines[1:]) if "SinglePartition" in line
    ]
    exchange_violations = {
        f"SinglePartition over {line}"
        for line in exchange_inputs
        if "[partial_" not in line
    }
    return exchange_violations | {
        operator for operator in FORBIDDEN_OPERATORS if operator in plan
    }


class PlanGuard:
    """Record plan violations in ``faults``, keyed by job name.

    Threads and streaming queries started by a job inherit its name.
    """

    def __init__(self) -> None:
        self.faults: dict[str, set[str]] = {}

    @classmethod
    @contextmanager
    def installed(cls) -> Iterator[PlanGuard]:
        guard = cls()
        with ExitStack() as stack:
            for owner, method_name in ACTIONS:
                wrapper = guard._wrap(getattr(owner, method_name))
                stack.enter_context(mock.patch.object(owner, method_name, wrapper))
            yield guard

    @contextmanager
    def watching(self, spark: SparkSession, job_name: str | None) -> Iterator[None]:
        spark.sparkContext.setLocalProperty(WATCHED_JOB_PROPERTY, job_name)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(WATCHED_JOB_PROPERTY, None)

    def _wrap(self, action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            if job_name := df.sparkSession.sparkContext.getLocalProperty(
                WATCHED_JOB_PROPERTY
            ):
                plan = df._jdf.queryExecution().executedPlan().toString()
                self.faults.setdefault(job_name, set()).update(
                    find_plan_violations(plan)
                )
            return action(target, *args, **kwargs)

        return wrapper
