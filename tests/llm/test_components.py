from __future__ import annotations

from collections import Counter

from feedlens.llm import components
from tests.llm.corpora import collect_multiset


def test_chains_spanning_multiple_tasks_resolve_to_min_node(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    edges_df = spark.range(2, 40, numPartitions=4).selectExpr(
        "struct(id, -id AS tag) AS node", "struct(id - 2 AS id, 2 - id AS tag) AS root"
    )
    roots_df = components.find_component_roots(
        edges_df.union(edges_df.limit(5))
    ).select("node.id", "root.id")
    assert collect_multiset(roots_df) == Counter(
        (node, node % 2) for node in range(2, 40)
    )
