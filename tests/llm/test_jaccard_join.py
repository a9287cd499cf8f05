from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedlens.llm import jaccard_join
from feedlens.llm.jaccard_join import find_jaccard_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    brute_force_components,
    generate_text,
    table,
    words,
)


def brute_force_jaccard_join(
    rows: list[tuple], threshold_percent: int, shingle_size: int
) -> Counter:
    sets = []
    for _, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        sets.append({tuple(tokens[start : start + shingle_size]) for start in starts})

    def is_similar(i: int, j: int) -> bool:
        return bool(sets[i]) and 100 * len(
            sets[i] & sets[j]
        ) >= threshold_percent * len(sets[i] | sets[j])

    ids = [doc_id for doc_id, _ in rows]
    components = zip(ids, sets, brute_force_components(ids, is_similar))
    return Counter(
        (doc_id, len(shingles), root, degree)
        for doc_id, shingles, (degree, root) in components
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build rows with near-duplicate groups, borderline pairs, a similarity chain and a shared passage."""
    rng, texts = random.Random(1), []
    for group, (length, num_copies) in enumerate(
        [(90, 90), (40, 25), (300, 12), (9, 8)]
    ):
        for copy_index in range(num_copies):
            tokens = words(group, length)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                tokens[rng.randrange(length)] = rng.choice(["x", "y", f"z{copy_index}"])
            texts.append(" ".join(tokens[: length - rng.choice([0, 0, 1, 4])]))
    texts += [
        " ".join(words("chain", 200)[start : start + 60]) for start in range(0, 100, 5)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(suffix_len, suffix_len)}"
        for suffix_len in range(0, 30)
    ]
    texts += [" ".join(words("edge", 104)[:length]) for length in (104, 84, 67)]
    texts += ["Ä b", "ä b", "A  B\tC", "a b c", "a a a a a", "a a a a a a a"]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@pytest.mark.parametrize("percent, width", [(80, 5), (50, 2)])
def test_links_and_components_match_brute_force_across_many_blocks(
    spark, percent, width
):
    rows = make_near_duplicate_corpus() + EDGE_CASE_ROWS
    result_df = find_jaccard_components(
        table(spark, rows),
        percent / 100,
        width,
        shard_bytes=60_000,
        block_shingles=6_000,
    )
    assert collect_multiset(result_df) == brute_force_jaccard_join(rows, percent, width)


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the input row count of each verification call."""
    original_verify = jaccard_join._verified
    row_counts = []

    def count_and_verify(tiles_df, similarity):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, similarity)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return row_counts


def test_verification_work_is_linear_in_dense_cluster_size(spark, shipped):
    # No shingle in this cluster is unique to one document, so its sets cannot be collapsed as equivalent.
    rows = [
        (10_000 + n, f"m{n // 30} {generate_text('crowd', 40)} n{n % 30}")
        for n in range(900)
    ]
    rows += make_near_duplicate_corpus()
    result_df = find_jaccard_components(
        table(spark, rows), count_links=False, block_shingles=10_000
    )
    assert collect_multiset(result_df) == Counter(
        row[:3] for row in brute_force_jaccard_join(rows, 80, 5)
    )
    assert sum(shipped) < 5 * len(rows)


def test_templated_pages_are_verified_once_and_preserve_link_counts(spark, shipped):
    # Two pages sharing 40 shingles have a similarity of exactly 0.8 with five unique shingles each, less with six.
    template = generate_text("template", 44)
    unique_word_counts = [0, *[1] * 300, *[5] * 200, *[6] * 5, *[11] * 3]
    rows = [
        (page_id, " ".join([template, *(f"p{page_id}w{i}" for i in range(count))]))
        for page_id, count in enumerate(unique_word_counts)
    ]
    result_df = find_jaccard_components(table(spark, rows), block_shingles=10_000)
    assert collect_multiset(result_df) == brute_force_jaccard_join(rows, 80, 5)
    assert sum(shipped) <= 10


def test_empty_table(spark):
    assert find_jaccard_components(table(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        find_jaccard_components(table(spark, []), threshold=0)
