"""Mix sources to target weights by systematic sampling.

Each source gets a target word count, which sets the expected number of copies of its documents.
Expected copies are accumulated within the source and shifted by one random offset, and a document
is sampled once for every integer the cumulative sum crosses at its row. Its copy count is therefore
the expected value rounded up or down.

Documents are sorted by size, so the rounding errors of adjacent rows cancel and a source misses
its target by less than its largest document. Every cumulative sum is range-partitioned, so neither
a large source nor the list of sources has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import WORD_PATTERN, sanitized_text, salted_lookup_join
from feedlens.operators.ranks import with_running_totals
from feedlens.session import materialize

# Fixed-point scale for expected copies. Summing them as integers avoids rounding errors.
PARTS = 2**24

Weighting = Callable[[DataFrame], DataFrame]


def weight_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name, using ``default_weight`` for null and unlisted sources."""
    entries = [
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    ]
    weight = F.coalesce(
        F.try_element_at(F.create_map(*entries), "source"), F.lit(default_weight)
    )
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rank_cols = {
            "name": F.struct(F.isnull("source").alias("last"), "source"),
            "turns": F.lit(1),
        }
        ranked = with_running_totals(
            sources.withColumns(rank_cols), [], "name", ["turns"]
        )
        weight_index = (F.col("turns_before") % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def with_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` word count to sources that have ``source_size`` and ``weight``.

    The budget, ``budget_share`` times the total size, is allocated by weight. Each source is capped
    at ``max_repeats`` times its size, and the excess is redistributed to the others by weight.

    Sources saturate in order of cap-to-weight ratio. Each one gives a candidate rate of words per
    unit weight, assuming only the preceding sources are saturated. The true rate is the maximum.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_repeats)
    ).otherwise(0.0)
    capped = sources.withColumns({"cap": cap, "full_at": F.try_divide(cap, "weight")})
    totals = with_running_totals(
        capped, [], "full_at", ["cap", "weight", "source_size"]
    )
    remaining_budget = budget_share * F.col("source_size_total") - F.col("cap_before")
    remaining_weight = F.greatest(
        F.col("weight_total") - F.col("weight_before"), "weight"
    )
    rate = (
        totals.filter("weight > 0")
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    return sources.withColumn("target", F.least(cap, rate * F.col("weight")))


def with_systematic_sample_counts(
    units: DataFrame,
    stratum_col: str,
    order_col: str,
    expected_copies: Column,
    seed: int,
) -> DataFrame:
    """Add ``copies``: how many integers the running sum of ``expected_copies`` crosses per row."""
    scaled = units.withColumn("parts", F.round(expected_copies * PARTS).cast("long"))
    start = F.col("parts_before") + F.pmod(
        F.xxhash64(F.lit(seed), stratum_col), F.lit(PARTS)
    )
    num_copies = F.floor((start % PARTS + F.col("parts")) / PARTS)
    totals = with_running_totals(scaled, [stratum_col], order_col, ["parts"])
    return totals.select(*units.columns, num_copies.alias("copies"))


def _sampling_unit() -> Column:
    """Build the sampling unit's key as a struct, so joins match even when its fields are null."""
    return F.struct("source", "doc_id", F.xxhash64("text").alias("tag")).alias("unit")


def _sample_units(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Return one row per sampling unit with its ``rows`` count, sizes, target and ``copies``."""
    size = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    units = materialize(
        docs.groupBy(_sampling_unit(), size).agg(F.count("*").alias("rows"))
    )
    word_count = F.col("size") * F.col("rows")
    source_sizes = units.groupBy("unit.source").agg(
        F.sum(word_count).alias("source_size")
    )
    sources = with_source_targets(
        materialize(weighting(source_sizes)), budget_share, max_repeats
    )
    targets = sources.select(
        F.struct("source").alias("stratum"), "source_size", "target"
    )

    sort_key = F.struct(
        word_count.alias("words"), F.xxhash64(F.lit(seed), "unit").alias("lot")
    )
    stratified = units.withColumns(
        {"stratum": F.struct("unit.source"), "place": sort_key}
    )
    with_targets = salted_lookup_join(stratified, targets, "stratum", "unit")
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return with_systematic_sample_counts(
        with_targets, "stratum", "place", expected_copies, seed
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count. ``weighting`` adds a ``weight`` to a table of sources.

    Each row gets ``doc_id``, ``size`` (words), ``source_size``, its source's ``target``, ``taken``
    (words across all copies), ``copies`` and ``source``. The result is deterministic for a given
    seed, regardless of partitioning. Null text counts as zero words, null is a valid source, and
    sources with no words are not sampled. Rows with the same id, source and text form one sampling
    unit and get the same number of copies. Other columns are ignored.
    """
    sampled = _sample_units(docs, weighting, budget_share, max_repeats, seed)
    return sampled.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "unit.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "unit.source",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus with all columns, repeating each row as ``plan_mix`` specifies."""
    sampled = _sample_units(docs, weighting, budget_share, max_repeats, seed).filter(
        "copies > 0"
    )
    keyed_docs = docs.select(_sampling_unit(), F.struct("*").alias("row"))
    sampled_docs = keyed_docs.join(sampled.select("unit", "copies"), "unit")
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
