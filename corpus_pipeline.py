"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. Its result is
checkpointed to Parquet, so losing an executor requires recomputing at most one stage.

Every stage accepts texts of any length and returns empty output for empty input. All stages except
the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import jaccard_join, language_id, line_dedup, mixing, packing
from feedlens.llm.queries import MIX, PACKING_TOKENIZER, read_corpus_table
from feedlens.llm.vocabularies import vocabulary_path
from feedlens.session import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled rows and keep texts with an identifiable language.

    Texts that are null, empty, without letters or tied between languages are dropped. Rows with a
    null ``lang`` are excluded from training but still classified. If no row is labelled, all texts
    with letters are kept. Duplicate rows get the same result, and a null id or source has no effect.
    """
    return language_id.filter_identified_languages(
        docs, language_id.train_language_model(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated spans of lines and drop documents that contain nothing else.

    The occurrence with the smallest id is kept (nulls last). Rows with the same id and text get the
    same result. Null and empty texts pass through, and ``n_chars`` is updated only for edited texts.
    """
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by Jaccard similarity >= 0.8 on five-word shingles.

    The smallest id is kept (nulls last), and rows with the same id and text are deduplicated. Null
    and empty texts never match another document.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their id.

    A null source forms its own group, and null or empty texts count as zero words. Ties in size are
    broken by hash, and rows with the same id, source and text are sampled equally often.
    """
    return mixing.mix_sources(docs, **MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids; see ``packing.assemble_sequences``.

    A null or empty text yields only the end token. Rows with duplicate or null ids are all packed
    and numbered in ``copy``.
    """
    return packing.pack_documents(docs, vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
