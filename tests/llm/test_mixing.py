from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from feedlens.llm import mixing
from feedlens.llm.queries import MIX
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, table

SOURCES = ["a"] * 12 + ["B", "c", "c", "c", "c", "é", "src10", "src2"]
ROWS = [
    *[
        (n, generate_text(n, random.Random(n).randint(1, 60)), None, SOURCES[n % 20])
        for n in range(600)
    ],
    *[row for row in EDGE_CASE_ROWS if row[0] != 9005],
    (9005, "word " * 9_000, None, "c"),
    (700, "", None, "silent"),
]


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        budget_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        caps = {name: 2 * source_sizes[name] for name in weights}
        capped_targets = {
            name: cap
            for name, cap in caps.items()
            if budget_per_weight * weights[name] > cap
        }
        if not capped_targets:
            return targets | {
                name: budget_per_weight * weight for name, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }


@pytest.fixture(scope="module")
def plan(spark):
    return mixing.plan_mix(table(spark, ROWS), **MIX).collect()


def test_sources_reach_redistributed_targets(plan):
    expected = Counter((row[0], len((row[1] or "").encode().split())) for row in ROWS)
    assert Counter((row.doc_id, row.size) for row in plan) == expected
    source_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
    for source, target in compute_redistributed_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = target / max(source_sizes[source], 1)
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mixed_corpus_matches_plan_regardless_of_row_order_and_partitioning(
    spark, plan, many_tasks
):
    docs_df = table(spark, ROWS[::-1])
    mixed_df = mixing.mix_sources(docs_df, **MIX)
    assert mixed_df.columns == docs_df.columns
    expected = Counter((row.doc_id,) for row in plan for _ in range(row.copies))
    assert collect_multiset(mixed_df.select("doc_id")) == expected


def test_enforces_caps_when_budget_exceeds_capacity(spark):
    sources_df = spark.sql(
        "VALUES ('a', 10), ('b', 20), (NULL, 70) AS t(source, source_size)"
    )
    result_df = mixing.with_source_targets(
        mixing.weight_by_name({"a": 1, "b": 3})(sources_df), 1.0, 2
    )
    assert dict(result_df.select("source", "target").collect()) == {
        "a": 20,
        "b": 40,
        None: 0,
    }


def test_empty_table(spark):
    assert mixing.plan_mix(table(spark, []), **MIX).collect() == []
