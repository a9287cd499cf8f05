from __future__ import annotations

from collections import Counter

import corpus_pipeline
from feedlens.session import stored
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, table


def test_each_stage_transforms_previous_stage_output(spark):
    languages = ["aa", "bb"] * 15
    clean_rows = [
        (n, generate_text(n, 80, lang), lang, f"site{n % 3}")
        for n, lang in enumerate(languages)
    ]
    footer = f"{generate_text('first', 6)}\n{generate_text('second', 6)}"
    body = generate_text("rest", 30)
    duplicate_rows = [
        (100, f"{generate_text('page', 30)}\n{footer}", "aa", "site0"),
        (101, f"{body}\n{footer}", "aa", "site0"),
        (102, clean_rows[0][1], "aa", "site1"),
        (103, f"{clean_rows[2][1]} kalo", "aa", "site2"),
        (None, f"{clean_rows[4][1]} kalo", "aa", "site2"),
    ]
    docs_df = table(spark, clean_rows + duplicate_rows + EDGE_CASE_ROWS).selectExpr(
        "*", "0L AS n_chars"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    lang_filtered, deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert lang_filtered.keys() >= {*range(30), 100, 101, 102, 103, 9005, None}
    assert not lang_filtered.keys() & {9001, 9002, 9003, 9004}
    assert lang_filtered - deduped == {102: 1, None: 1}
    assert (101, body, len(body)) in [
        (row.doc_id, row.text, row.n_chars) for row in stage_outputs[1]
    ]
    assert [row.doc_id for row in stage_outputs[1] if row.n_chars] == [101]
    assert deduped - near_deduped == {103: 1, 9007: 1, None: 1}
    assert mixed.keys() <= near_deduped.keys() and mixed[0] == 2
    assert (
        Counter(piece.doc_id for piece in stage_outputs[4] if piece.start == 0) == mixed
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, EDGE_CASE_ROWS), ""
    )
    expected = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if any(map(str.isalpha, text or ""))
    ]
    assert collect_multiset(filtered_df.select("doc_id", "text")) == Counter(expected)


def test_empty_table_passes_through_every_stage(spark):
    docs_df = table(spark, [])
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, ""))
        assert docs_df.isEmpty()
