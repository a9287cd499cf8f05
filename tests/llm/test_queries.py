from __future__ import annotations

import zlib

import pytest

from feedlens.llm import queries, queries_sql
from tests.support import assert_rows_equal, query_duckdb


@pytest.mark.parametrize(
    "name", ["exact_copies", "page_verdicts", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    create_views_sql = "".join(
        f"CREATE OR REPLACE VIEW {table} AS FROM '{sample_dir}/{table}.parquet';"
        for table in ("documents", "pages")
    )
    expected = query_duckdb(
        sample_dir, create_views_sql + getattr(queries_sql, name.upper())
    )
    assert_rows_equal(getattr(queries, name)(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, sample_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert len(predictions) == len(labels)
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        labels[doc_id] == lang for doc_id, lang in held_out.items()
    ) >= 0.99 * len(held_out)
