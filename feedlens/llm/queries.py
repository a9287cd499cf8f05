"""Queries that run each corpus operator with production settings on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    packing,
    token_counts,
    url_filter,
)
from feedlens.llm.vocabularies import vocabulary_path

HELD_OUT_FOLDS = 5
COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
MIX = {
    "weighting": mixing.weight_round_robin((5, 2, 1)),
    "budget_share": 1.5,
    "max_repeats": 2,
}

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    model = language_id.train_language_model(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return embedding_dedup.find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in the token limit."""
    model_path = vocabulary_path(COUNTING_MODEL, tokenizer_dir)
    prefix_counts = token_counts.prefix_token_counts(
        read_corpus_table(spark, data_dir), model_path
    )
    prefix_tokens = F.col("prefix_tokens")
    num_tokens = token_counts.tokens_in_prefix(prefix_tokens)
    return prefix_counts.select(
        "doc_id",
        "n_bytes",
        num_tokens.alias("n_tokens"),
        (num_tokens > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_tokens, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir), **MIX)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    model = license_scan.train_license_model(spark)
    return license_scan.scan_licenses(read_corpus_table(spark, data_dir), model)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(read_corpus_table(spark, data_dir), tokenizer_path)
    return pieces.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "context", "step_id", "device", "copy"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.find_jaccard_components(read_corpus_table(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow/block rules to each page's URL. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines across the corpus, keeping the first occurrence."""
    return line_dedup.deduplicate_lines(read_corpus_table(spark, data_dir))
