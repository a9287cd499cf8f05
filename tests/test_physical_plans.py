"""Test the physical plan properties that determine how queries scale."""

from __future__ import annotations

import re

import pytest

from feedlens.jobs.ingest import copy_log
from feedlens.plans import alerts, experiments
from feedlens.plans.reports_sql import APP_FEED_DAILY
from tests.plan_guard import find_plan_violations


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_plan_guard_flags_unpartitioned_window_but_not_global_aggregate(spark):
    def get_violations(expression):
        df = spark.range(9).selectExpr(expression)
        return find_plan_violations(df._jdf.queryExecution().executedPlan().toString())

    assert get_violations("sum(id) OVER ()") and not get_violations("sum(id)")
