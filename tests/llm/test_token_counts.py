from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.llm import token_counts
from feedlens.llm.queries import COUNTING_MODEL
from feedlens.llm.vocabularies import vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, table

TEXT_FRAGMENTS = (
    " ",
    "    ",
    "\n",
    "\r",
    "inter",
    "nation",
    "al",
    "aaa",
    "==",
    "\u2581",
    "<s>",
    ");",
)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(COUNTING_MODEL)


@pytest.fixture(scope="module")
def encode(path):
    return sentencepiece.SentencePieceProcessor(model_file=path).encode


@pytest.fixture(scope="module")
def counter(path):
    return token_counts.PrefixTokenCounter(token_counts.load_merge_scores(path))


def brute_force_prefix_token_counts(encode, text):
    return [len(encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_prefix_counts_match_brute_force(counter, encode, text):
    assert counter.counts(text).tolist() == brute_force_prefix_token_counts(
        encode, text
    )


def test_prefix_counts_match_brute_force_with_long_runs_and_full_cache(
    counter, encode, monkeypatch
):
    monkeypatch.setattr(token_counts, "MEMO_ENTRIES", 5)
    text = " " * 70 + "-" * 70 + "ab" * 40 + " one two three four five six one two"
    assert counter.counts(text).tolist() == brute_force_prefix_token_counts(
        encode, text
    )


def test_edge_case_rows(spark, path, encode):
    counts_df = token_counts.prefix_token_counts(table(spark, EDGE_CASE_ROWS), path)
    result_df = counts_df.select(
        "doc_id", "n_bytes", token_counts.tokens_in_prefix(counts_df.prefix_tokens)
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert collect_multiset(result_df) == Counter(
        (n, len(text.encode()), len(encode(text))) for n, text in texts
    )


def test_token_budget_and_prefix_count_lookups(spark, path, encode):
    text = "An internationalization of understanding"
    counts = brute_force_prefix_token_counts(encode, text)
    assert counts != sorted(counts)
    counts_df = token_counts.prefix_token_counts(table(spark, [(1, text)]), path)
    prefix_tokens_col = counts_df.prefix_tokens
    prefix_lengths, prefix_counts = counts_df.select(
        F.array(
            *[
                token_counts.longest_prefix_within(prefix_tokens_col, budget)
                for budget in range(8)
            ]
        ),
        F.array(
            *[
                token_counts.tokens_in_prefix(prefix_tokens_col, num_chars)
                for num_chars in (0, 9, 999)
            ]
        ),
    ).first()
    assert prefix_lengths == [
        max(end for end, n in enumerate(counts) if n <= budget) for budget in range(8)
    ]
    assert prefix_counts == [0, counts[9], counts[-1]]


def test_empty_table(spark, path):
    assert token_counts.prefix_token_counts(table(spark, []), path).collect() == []
