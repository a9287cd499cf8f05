"""Detect licence notices with a trained paragraph classifier, using only DataFrame functions.

A multinomial logistic regression on sparse word unigrams and bigrams predicts a paragraph's licence
family, or ``unknown``. A temperature and the bias of ``unknown`` are calibrated on held-out
examples. A prediction is confirmed if the paragraph contains most of a template for that family.
Lines spanned by one sentence are also classified together, so a notice may be wrapped at any width.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.frames import row_key
from feedlens.llm.license_notices import HARD_NEGATIVES, NOTICES, STOP_WORDS
from feedlens.session import materialize

UNKNOWN = "unknown"
MAX_FEATURES = 20_000
MAX_EXAMPLES = 20_000
VARIANTS = 24
WORD_DROPOUT_PERCENT = 12
CALIBRATION_FOLDS = 4
PENALTY = 0.002
ITERATIONS = 25
TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
UNKNOWN_SHIFTS = tuple(step / 2 for step in range(-6, 7))

_HAS_WORD = r"[\p{L}\p{N}]"
_ENDS_SENTENCE = r"[.!?][^\p{L}\p{N}.!?,;]*$"
_RESUMES_SENTENCE = r"^[^\p{L}\p{N}]*[\p{Ll}\p{N}]"


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier. Its tables are broadcast, and do not grow with the corpus.

    ``weights`` has at most ``MAX_FEATURES`` rows, each with an ``ngram`` and one weight per class.
    ``templates`` has one row per ``family``, with the n-grams of each of its notices.
    """

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame
    templates: DataFrame


def _table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a DataFrame of literals. Unlike ``createDataFrame``, this starts no Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _extract_ngrams(paragraphs: DataFrame, *keys: str) -> DataFrame:
    """Explode each ``paragraph`` into unigrams and bigrams that do not start with a stop word."""
    words = F.array_remove(F.split(F.lower("paragraph"), r"[^\p{L}\p{N}]+"), "")
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    ngrams = F.array("word", F.concat("word", F.lit(" "), "following"))
    return (
        paragraphs.select(*keys, words.alias("word"))
        .select(*keys, F.inline(F.arrays_zip("word", next_words)))
        .filter(~F.col("word").isin(*STOP_WORDS))
        .select(*keys, F.explode(ngrams).alias("ngram"))
    )


def _collect_ngram_sets(ngrams: DataFrame, *keys: str) -> DataFrame:
    return ngrams.groupBy(*keys).agg(F.collect_set("ngram").alias("ngrams"))


def _generate_training_examples(seed_texts: DataFrame) -> DataFrame:
    """Augment the seed texts with word dropout, and add single words as ``unknown`` examples."""

    def should_keep_word(_: Column, index: Column) -> Column:
        bucket = F.pmod(F.xxhash64("paragraph", "variant", index), F.lit(100))
        return (F.col("variant") == 0) | (bucket >= WORD_DROPOUT_PERCENT)

    words = F.split("paragraph", " ")
    replicated = seed_texts.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1)))
    )
    variants = replicated.select(
        "family", "variant", F.array_join(F.filter(words, should_keep_word), " ")
    )
    negatives = _extract_ngrams(seed_texts).select(
        F.lit(UNKNOWN), F.lit(0), F.substring_index("ngram", " ", 1)
    )
    return variants.union(negatives.dropna().distinct()).toDF(
        "family", "variant", "paragraph"
    )


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and the ``unknown`` logit shift that minimize log loss."""

    def calibrate_logit(logit: Column, class_index: Column) -> Column:
        return logit / F.col("temperature") + F.when(
            class_index == 0, F.col("shift")
        ).otherwise(0.0)

    best = (
        held_out.select(
            "label", vector_to_array(F.col("rawPrediction")).alias("logits")
        )
        .withColumn("temperature", F.explode(F.lit(list(TEMPERATURES))))
        .withColumn("shift", F.explode(F.lit(list(UNKNOWN_SHIFTS))))
        .withColumn("logits", F.transform("logits", calibrate_logit))
        .groupBy("temperature", "shift")
        .agg(
            F.avg(_log_sum_exp(F.col("logits")) - F.get("logits", "label")).alias(
                "loss"
            )
        )
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return best.temperature, best.shift


def train_license_model(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_examples: int = MAX_EXAMPLES,
) -> LicenseModel:
    """Train a licence family classifier on at most ``max_examples`` variants of ``notices``.

    ``hard_negatives`` are labelled ``unknown``. A quarter of the examples is held out to calibrate.
    """
    classes = (UNKNOWN, *sorted(notices))
    rows = [
        {"family": family, "paragraph": paragraph}
        for family, paragraphs in {**notices, UNKNOWN: hard_negatives}.items()
        for paragraph in paragraphs
    ]
    seed_texts = _table(spark, rows, "family: string, paragraph: string")
    augmented = _generate_training_examples(seed_texts).withColumn(
        "lot", F.xxhash64("family", "variant", "paragraph")
    )
    label = F.array_position(F.lit(list(classes)), F.col("family")).cast("int") - 1
    examples = materialize(
        _collect_ngram_sets(
            _extract_ngrams(augmented, "lot", "family"), "lot", "family"
        )
        .withColumn("label", label)
        .orderBy("lot")
        .limit(max_examples)
    )
    is_held_out = F.pmod("lot", F.lit(CALIBRATION_FOLDS)) == 0
    is_known = F.col("family") != UNKNOWN

    vectorizer = CountVectorizer(
        inputCol="ngrams", outputCol="features", binary=True, vocabSize=MAX_FEATURES
    ).fit(examples.filter(is_known))
    vectors = vectorizer.transform(examples)
    classifier = LogisticRegression(
        family="multinomial",
        regParam=PENALTY,
        standardization=False,
        maxIter=ITERATIONS,
    ).fit(vectors.filter(~is_held_out))
    temperature, shift = _fit_calibration(
        classifier.transform(vectors.filter(is_held_out))
    )

    unknown_intercept, *family_intercepts = (
        classifier.interceptVector.toArray() / temperature
    ).tolist()
    coefficients = (classifier.coefficientMatrix.toArray().T / temperature).tolist()
    weights = [
        {"ngram": ngram, "weights": values}
        for ngram, values in zip(vectorizer.vocabulary, coefficients)
    ]
    keys = ("family", "paragraph")
    templates = _collect_ngram_sets(
        _extract_ngrams(seed_texts.filter(is_known), *keys), *keys
    )
    return LicenseModel(
        classes,
        (unknown_intercept + shift, *family_intercepts),
        materialize(_table(spark, weights, "ngram: string, weights: array<double>")),
        materialize(
            templates.groupBy("family").agg(F.collect_list("ngrams").alias("templates"))
        ),
    )


def classify_paragraphs(
    paragraphs: DataFrame, model: LicenseModel, *keys: str
) -> DataFrame:
    """Return ``family``, ``probability`` and ``template_match`` for each keyed ``paragraph``.

    The match is the largest fraction of a template's n-grams found in the paragraph, or null for
    ``unknown``. Paragraphs with none of the model's features are omitted.
    """

    def compute_coverage(template: Column) -> Column:
        return F.size(F.array_intersect(template, "ngrams")) / F.size(template)

    vocabulary = F.broadcast(model.weights.select("ngram"))
    features = _collect_ngram_sets(
        _extract_ngrams(paragraphs, *keys).join(vocabulary, "ngram", "left_semi"), *keys
    )
    logits = [
        F.sum(F.col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    max_logit = F.array_max("logits")
    family = F.element_at(
        F.lit(list(model.classes)), F.array_position("logits", max_logit).cast("int")
    )
    match = F.array_max(F.transform("templates", compute_coverage)).alias(
        "template_match"
    )
    return (
        features.select(*keys, F.explode("ngrams").alias("ngram"))
        .join(F.broadcast(model.weights), "ngram")
        .groupBy(*keys)
        .agg(F.array(*logits).alias("logits"), F.collect_list("ngram").alias("ngrams"))
        .withColumns(
            {
                "family": family,
                "probability": F.exp(max_logit - _log_sum_exp(F.col("logits"))),
            }
        )
        .join(F.broadcast(model.templates), "family", "left")
        .select(*keys, "family", "probability", match)
    )


def _split_passages(texts: DataFrame, separator: str) -> DataFrame:
    """Group wrapped lines into passages, each with its ``lines`` and its ``first`` line number."""
    lines, starts = F.col("lines"), F.col("firsts")

    def mark_passage_start(line: Column, line_number: Column) -> Column:
        prev_line = F.get(lines, line_number - 1)
        continues_sentence = ~prev_line.rlike(_ENDS_SENTENCE) | line.rlike(
            _RESUMES_SENTENCE
        )
        is_wrapped = (
            (line_number > 0)
            & continues_sentence
            & prev_line.rlike(_HAS_WORD)
            & line.rlike(_HAS_WORD)
        )
        return F.when(~is_wrapped, line_number)

    def build_passage(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(lines))
        return F.struct(
            start.alias("first"), F.slice(lines, start + 1, end - start).alias("lines")
        )

    return (
        texts.select("key", F.split("text", separator).alias("lines"))
        .withColumn("firsts", F.array_compact(F.transform(lines, mark_passage_start)))
        .select("key", F.inline(F.transform(starts, build_passage)))
    )


def _explode_paragraphs(passages: DataFrame) -> DataFrame:
    """Emit one row per line with its ``number``, and one per multi-line passage with a null one."""

    def build_paragraph(text: Column, offset: Column) -> Column:
        return F.struct(
            (F.col("first") + offset).alias("number"), text.alias("paragraph")
        )

    lines = F.transform("lines", build_paragraph)
    full_passage = build_paragraph(F.array_join("lines", " "), F.lit(None).cast("int"))
    paragraphs = F.when(
        F.size("lines") > 1, F.array_append(lines, full_passage)
    ).otherwise(lines)
    return passages.select("key", "first", F.inline(paragraphs))


def _apply_passage_matches(predictions: DataFrame) -> DataFrame:
    """Raise each line's template match to its passage's, if both have the same predicted family.

    A passage is kept as its own row, at its first line number, if no line shares its family.
    """
    family_window = Window.partitionBy("key", "first", "family")
    is_passage = F.col("number").isNull()
    passage_match = F.max(F.when(is_passage, F.col("template_match"))).over(
        family_window
    )
    return (
        predictions.withColumn(
            "template_match", F.greatest("template_match", passage_match)
        )
        .withColumn("located", F.count("number").over(family_window) > 0)
        .filter(~(is_passage & F.col("located")))
        .withColumn("number", F.coalesce("number", "first"))
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_match: float = 0.7, separator: str = "\n"
) -> DataFrame:
    """Classify every paragraph of every text, splitting on the ``separator`` regex.

    Each row gets ``doc_id``; ``license``, the best confirmed family or ``unknown``; ``licenses``,
    all confirmed families; and ``findings``, the number, family, probability, template match and
    confirmation flag of every paragraph that is not ``unknown``. A finding is confirmed if its
    template match is at least ``min_match``.

    To confirm hard-wrapped notices, consecutive paragraphs are also classified as one passage. It
    ends at a paragraph without words, or at a sentence ending unless the next paragraph starts in
    lower case or with a digit.

    Families are ranked by best match, then by earliest paragraph. A null or empty text has no
    findings. Ids may be null or duplicated, texts may have any length, and other columns are
    ignored.
    """
    texts = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", "text")
    paragraphs = _explode_paragraphs(_split_passages(texts, separator))
    is_confirmed = F.col("template_match") >= min_match
    finding = F.struct(
        F.col("number").alias("paragraph"),
        "family",
        F.round("probability", 3).alias("probability"),
        "template_match",
        is_confirmed.alias("confirmed"),
    )
    rank_key = F.when(is_confirmed, F.struct("template_match", -F.col("number")))
    doc_findings = (
        classify_paragraphs(paragraphs, model, "key", "first", "number")
        .filter(F.col("family") != UNKNOWN)
        .transform(_apply_passage_matches)
        .groupBy("key")
        .agg(
            F.max_by("family", rank_key).alias("license"),
            F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
                "licenses"
            ),
            F.sort_array(F.collect_list(finding)).alias("findings"),
        )
    )
    return texts.join(doc_findings, "key", "left").select(
        "doc_id",
        F.coalesce("license", F.lit(UNKNOWN)).alias("license"),
        *[F.coalesce(name, F.array()).alias(name) for name in ("licenses", "findings")],
    )
