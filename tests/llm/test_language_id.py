from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from feedlens.llm import language_id
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_multiset,
    generate_text,
    table,
)

LABELLED_DOCS = [
    (i, generate_text(i, 60, lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (7000, "1 2 3", "aa"), *EDGE_CASE_ROWS]
    return language_id.train_language_model(table(spark, LABELLED_DOCS + invalid_rows))


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 9, 40, 256])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = language_id.make_codewords(languages)
    assert (codewords @ codewords.T)[~np.eye(languages, dtype=bool)].max() <= 0


def test_classifies_unseen_texts_and_edge_cases(spark, model):
    languages = [*SYLLABLES] * 9
    rows = [
        (i, generate_text(-1 - i, 4, lang).upper()) for i, lang in enumerate(languages)
    ]
    predictions = language_id.identify_languages(
        table(spark, rows + EDGE_CASE_ROWS), model
    ).collect()
    assert [row.lang_pred for row in predictions[: len(rows)]] == languages
    for (doc_id, text), row in zip(
        EDGE_CASE_ROWS, predictions[len(rows) :], strict=True
    ):
        has_letters = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letters


def test_decode_corrects_single_bit_error_and_flags_ties_as_ambiguous(model):
    margins = 4 * model.codewords[2]
    margins[0] *= -1
    lang, _, _, bit_errors, is_ambiguous = model.decode(margins, 0.1)
    assert (lang, bit_errors, is_ambiguous) == ("cc", 1, False)
    lang, _, runner_up, _, is_ambiguous = model.decode(
        4 * model.codewords[:2].sum(axis=0), 0.1
    )
    assert ({lang, runner_up}, is_ambiguous) == ({"aa", "bb"}, True)


def test_prediction_uses_full_text(model):
    assert (
        model.identify(
            f"{generate_text(0, 5_000, 'aa')} {generate_text(0, 20_000, 'cc')}", 0.1
        )[0]
        == "cc"
    )


def test_filter_keeps_identified_documents_with_all_columns(spark, model):
    docs_df = table(spark, [*LABELLED_DOCS[:6], (50, None), (51, "404")])
    filtered_df = language_id.filter_identified_languages(docs_df, model)
    assert collect_multiset(filtered_df) == collect_multiset(
        docs_df.filter("doc_id < 6")
    )


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    sample, reordered_sample = (
        language_id._sample_passages(table(spark, rows), 60)
        for rows in (LABELLED_DOCS, LABELLED_DOCS[::-1])
    )
    assert sample == reordered_sample
    assert Counter(lang for lang, _ in sample) == dict.fromkeys(SYLLABLES, 10)


def test_handles_no_labels_single_label_and_empty_table(spark):
    untrained_model = language_id.train_language_model(table(spark, []))
    assert untrained_model.identify("words", 0.1)[:2] == ("und", 0.0)
    assert language_id.fit([("aa", "kalo")]).identify("words", 0.1)[:2] == ("aa", 1.0)
    assert (
        language_id.identify_languages(table(spark, []), untrained_model).collect()
        == []
    )
