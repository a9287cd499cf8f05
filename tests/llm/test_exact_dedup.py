from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.exact_dedup import PatriciaTrie, TrieLeaf, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, table


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=6), max_size=60))
def test_trie_deduplicates_keys_by_exact_bytes(strings):
    keys = [f"{string}$".encode() for string in strings]
    trie = PatriciaTrie()
    for doc_id, key in reversed(list(enumerate(keys))):
        trie.insert(TrieLeaf(key, doc_id, 0))
    actual = sorted((leaf.key, leaf.doc_id, leaf.copies) for leaf in trie.drain())
    assert actual == sorted(
        (key, keys.index(key), keys.count(key)) for key in set(keys)
    )
    assert trie.drain() == []


def test_duplicate_groups_match_brute_force_when_tries_overflow(spark, many_tasks):
    rows = [(i, generate_text(i % 40, 8) + " " * (i % 3)) for i in range(120)]
    rows += [(500 + i, "the same") for i in range(80)] + EDGE_CASE_ROWS
    rows += [
        (200, "th e\vsame"),
        (201, "The same"),
        (202, "the\u00a0same"),
        (200, "thesame"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    expected = Counter()
    for content, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for i, (doc_id, _) in enumerate(members):
            expected[doc_id, members[0][0], len(members), i == 0, digest] += 1
    assert (
        collect_multiset(find_exact_duplicates(table(spark, rows), trie_bytes=3_000))
        == expected
    )


def test_empty_table(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
