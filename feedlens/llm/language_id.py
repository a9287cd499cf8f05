"""Language identification with error-correcting output codes.

Every language has a codeword, and one logistic classifier on hashed character n-grams predicts
each bit. A text gets the language whose codeword is nearest by loss-weighted decoding (Escalera,
Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010): each
bit contributes its logistic loss, weighted by that classifier's reliability for that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.batches import iter_rows, slice_batches, to_batches
from feedlens.llm.frames import sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_NGRAM = 3
FEATURE_BITS = 16
PASSAGE_CHARS = 80
WINDOW_CHARS = 16_384
EPOCHS = 2
LEARNING_RATE = 0.5

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "bit_errors": pa.int32(),
        "ambiguous": pa.bool_(),
    }
)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build one row of +1 and -1 per language. Any two rows differ in at least half their bits.

    Uses an exhaustive code (one bit per binary split) up to five languages, else a Hadamard code.
    """
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        bits = splits >> np.arange(n_languages)[:, None] & 1
    else:
        splits = np.arange(1, 2 ** (n_languages - 1).bit_length())
        bits = np.bitwise_count(splits & np.arange(n_languages)[:, None]) & 1
    return np.where(bits, 1, -1).astype(np.float32)


def _to_normalized_code_points(text: str) -> np.ndarray:
    """Return lower-case code points, with one space between and around runs of letters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
    return np.where(is_letter, code_points, _SPACE)[keep_mask]


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashed feature indices of all n-grams, in arrays of bounded length."""
    for start in range(0, len(code_points), WINDOW_CHARS):
        window = code_points[start : start + WINDOW_CHARS + LONGEST_NGRAM - 1]
        hashes = np.zeros(len(window) + 1, np.uint32)
        for offset in range(LONGEST_NGRAM):
            hashes = (hashes[:-1] + window[offset:]) * _GOLDEN_RATIO
            yield hashes[:WINDOW_CHARS] >> (32 - FEATURE_BITS)


def _feature_value(length: int) -> float:
    """Return the value of one n-gram. Evidence grows up to ``PASSAGE_CHARS``, then is averaged.

    Averaging keeps a long bilingual text as uncertain as a short one.
    """
    return math.sqrt(min(length, PASSAGE_CHARS) / LONGEST_NGRAM) / length


@dataclass(frozen=True)
class LanguageModel:
    """Codewords and reliabilities indexed by (language, bit), and weights by (feature, bit).

    The model is copied to each task. It has a fixed feature count and at most ``MAX_LANGUAGES``
    bits, so it stays under 64 MiB.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def identify(
        self, text: str, min_score_gap: float
    ) -> tuple[str, float, str | None, int, bool]:
        """Return the predicted language, score, runner-up, bit error count and ambiguity flag."""
        code_points = _to_normalized_code_points(text)
        if len(code_points) == 1 or not self.languages:
            return UNDETERMINED, 0.0, None, 0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, 0, False
        weight_sums = sum(
            np.ones(len(features), np.float32) @ self.weights.take(features, axis=0)
            for features in _hash_ngrams(code_points)
        )
        return self.decode(
            weight_sums * _feature_value(len(code_points)), min_score_gap
        )

    def decode(
        self, margins: np.ndarray, min_score_gap: float
    ) -> tuple[str, float, str, int, bool]:
        """Choose the codeword nearest to the classifiers' real-valued outputs."""
        agreement = self.codewords * margins.astype(np.float64)
        distances = (self.reliability * np.logaddexp(0, -agreement)).sum(axis=1)
        # Codewords differ in half their bits, so doubling a distance gap approximates a logit.
        odds = np.exp(2 * (distances.min() - distances))
        scores = odds / odds.sum()
        best, runner_up = np.argsort(distances, kind="stable")[:2]
        return (
            self.languages[best],
            float(scores[best]),
            self.languages[runner_up],
            int((agreement[best] <= 0).sum()),
            bool(scores[best] - scores[runner_up] < min_score_gap),
        )


def _sample_passages(
    labelled_docs: DataFrame, max_passages: int
) -> list[tuple[str, str]]:
    """Sample up to ``max_passages`` (language, passage) pairs, with equal quotas per language."""
    labelled_docs = labelled_docs.where(F.col("lang").isNotNull())
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, max_passages):
        raise ValueError(
            f"Cannot learn more than {min(MAX_LANGUAGES, max_passages)} languages"
        )
    if not lang_counts:
        return []
    quota = max_passages // len(lang_counts)
    fractions = F.create_map(
        *[F.lit(item) for lang, count in lang_counts for item in (lang, quota / count)]
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    chunks = F.regexp_extract_all(
        sanitized_text(), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    passages = (
        labelled_docs.where(uniform_hash < fractions[F.col("lang")])
        .select("lang", F.explode(chunks).alias("passage"))
        .where(F.col("passage").rlike(_LETTER_PATTERN))
        .distinct()
        .select(F.row_number().over(sample_window).alias("turn"), "lang", "passage")
        .where(F.col("turn") <= quota)
    )
    return [(lang, passage) for _, lang, passage in sorted(passages.collect())]


def fit(passages: Sequence[tuple[str, str]]) -> LanguageModel:
    """Fit all bit classifiers on (language, passage) pairs using AdaGrad.

    The middle word of each passage is also used as a separate example, to handle very short texts.
    Reliability is measured in the first epoch, by scoring each example before training on it.
    """
    languages = tuple(sorted({lang for lang, _ in passages}))
    codewords = make_codewords(len(languages))
    examples = []
    for lang, passage in passages:
        words = passage.split()
        for code_points in map(
            _to_normalized_code_points, (passage, words[len(words) // 2])
        ):
            features, counts = np.unique(
                np.concatenate([*_hash_ngrams(code_points)]), return_counts=True
            )
            values = counts.astype(np.float32) * _feature_value(len(code_points))
            examples.append((languages.index(lang), features, values))

    weights = np.zeros((2**FEATURE_BITS, codewords.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-4)
    n_correct = np.ones_like(codewords)
    for epoch in range(EPOCHS):
        for label, features, values in examples:
            bits = codewords[label]
            agreement = bits * (values @ weights[features])
            if epoch == 0:
                n_correct[label] += agreement > 0
            gradient = np.outer(values, bits * np.exp(-np.logaddexp(0, agreement)))
            squared_grad_sums[features] += gradient**2
            weights[features] += (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[features])
            )
    return LanguageModel(
        languages, codewords, n_correct / n_correct.sum(axis=1, keepdims=True), weights
    )


def train_language_model(
    labelled_docs: DataFrame, max_passages: int = 8_000
) -> LanguageModel:
    """Train on at most ``max_passages`` passages of ``text`` from rows with a non-null ``lang``.

    Passages have ``PASSAGE_CHARS`` characters and come from anywhere in a text; allow about 2,000
    per language. Sampling is hash-based, so it does not depend on partitioning or row order.
    """
    return fit(_sample_passages(labelled_docs, max_passages))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Predict each document's language from its full text alone, without a shuffle.

    Each row gets ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``runner_up``, ``bit_errors`` (bits
    corrected by decoding) and ``ambiguous`` (the top two scores differ by under ``min_score_gap``).
    Null texts, texts without letters, and all texts if the model was trained without labels get
    ``und`` and score 0. Ties are broken by language name and marked ambiguous. Ids may be null or
    duplicated, texts may have any length, and other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(slice_batches(batches), "doc_id", "text")
        predictions = (
            (doc_id, *model.identify(text, min_score_gap)) for doc_id, text in rows
        )
        return to_batches(predictions, _PREDICTION_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(predict, from_arrow_schema(_PREDICTION_SCHEMA))


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Keep rows whose text has letters and an unambiguous language, preserving all columns.

    A model trained without labels marks nothing as ambiguous, so an unlabelled corpus is retained.
    """
    if not model.languages:
        return docs.where(sanitized_text().rlike(_LETTER_PATTERN))

    @F.arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        predictions = (model.identify(text.as_py(), min_score_gap) for text in texts)
        mask = [
            lang != UNDETERMINED and not ambiguous
            for lang, *_, ambiguous in predictions
        ]
        return pa.array(mask, pa.bool_())

    return docs.where(is_identified(sanitized_text()))
