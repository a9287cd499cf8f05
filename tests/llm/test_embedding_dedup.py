from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.embedding_dedup import SignHashing, find_embedding_duplicates
from tests.llm.corpora import collect_multiset, brute_force_components, table

VECTOR_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def brute_force_dedup(rows: list[tuple]) -> Counter:
    def is_similar(i: int, j: int) -> bool:
        (_, a, label), (_, b, other_label) = rows[i], rows[j]
        if label is None or label != other_label or not a or not b or len(a) != len(b):
            return False
        if not (
            all(x is not None and math.isfinite(x) for x in a + b) and any(a) and any(b)
        ):
            return False
        return np.divide(a, math.hypot(*a)) @ np.divide(b, math.hypot(*b)) >= 0.93

    ids = [row[0] for row in rows]
    components = zip(ids, brute_force_components(ids, is_similar))
    return Counter(
        (vec_id, degree, root, vec_id == root) for vec_id, (degree, root) in components
    )


def test_links_and_components_match_brute_force_with_split_buckets(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((6, 24))
    vectors = [centroids[0] + rng.normal(0, 0.05, 24) for _ in range(110)]
    vectors += [centroids[1 + i % 4] + rng.normal(0, 0.27, 24) for i in range(120)]
    vectors += [centroids[5]] * 30 + [*rng.standard_normal((40, 24))]
    vectors += [np.array([math.cos(i / 4), math.sin(i / 4)]) for i in range(12)]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (2000, [1.0, 2.0], None),
        (2001, [1.0, 2.0], None),
        rows[0],
        (None, *rows[0][1:]),
    ]
    rows += [
        (2002, [1e200, 0.0, 2e200], 3),
        (2003, [1e-200, -0.0, 2e-200], 3),
        (None, None, None),
    ]

    result_df = find_embedding_duplicates(
        table(spark, rows, VECTOR_SCHEMA), miss_rate=1e-6, block_vectors=32
    )
    assert collect_multiset(result_df) == brute_force_dedup(rows)


@pytest.mark.parametrize("vectors", [0, 10**4, 10**9])
def test_lsh_tables_bound_miss_rate_at_any_scale(vectors):
    hashing = SignHashing.for_recall(vectors, 0.93, 1e-4, seed=0)
    collision_probability = (1 - math.acos(0.93) / math.pi) ** hashing.bits
    assert (1 - collision_probability) ** hashing.tables <= 0.5e-4
    assert vectors / 2**hashing.bits <= 64


def test_empty_table(spark):
    assert find_embedding_duplicates(table(spark, [], VECTOR_SCHEMA)).collect() == []
