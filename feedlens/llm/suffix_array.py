"""Build a distributed suffix array over many symbol sequences to find repeated substrings.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A suffix's rank (``name``) at level
``k`` orders it by its first ``2**k`` symbols, and comes from sorting the previous level's rank pairs.

A unique symbol cannot be part of a repeat, so sequences are split into segments at such symbols. A
segment is finished once the prefix length covers it, so only long repeats need many passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.batches import iter_rows, to_batches
from feedlens.llm.ranges import sample_range_boundaries, zone
from feedlens.operators.skew import NUM_SALT_BUCKETS
from feedlens.session import stored

SEQUENCE_KEY = ("id", "tag")
POSITION_KEY = (*SEQUENCE_KEY, "position")
FAN_IN = 256

_SORT_KEY = ("names", *POSITION_KEY)
_SWEEP_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*POSITION_KEY, "block", "turn", "length"), pa.int64()),
        "settled": pa.bool_(),
    }
)


def _rank_pairs(pairs: DataFrame, num_rows: int) -> DataFrame:
    """Add a rank (``name``) by ``head`` and ``tail``, and flag possible duplicates as ``shared``.

    This is a sample sort. A hot pair becomes a range boundary, so its rank is known without
    sorting and its rows can be salted across many tasks.
    """
    is_boundary = F.col("zone") % 2 == 1
    boundaries = sample_range_boundaries(pairs.select("head", "tail"), num_rows)
    zoned = pairs.withColumn("zone", zone(boundaries, "head", "tail"))
    salted = zoned.withColumn(
        "salt",
        F.when(is_boundary, F.pmod(F.hash(*POSITION_KEY), F.lit(NUM_SALT_BUCKETS))),
    )
    rank_window = Window.partitionBy("zone", "salt").orderBy("head", "tail")
    rank = F.shiftleft("zone", 32) + F.dense_rank().over(rank_window)
    adjacent_matches = [
        F.lag(F.struct("head", "tail"), offset)
        .over(rank_window)
        .eqNullSafe(F.struct("head", "tail"))
        for offset in (1, -1)
    ]
    maybe_duplicate = is_boundary | adjacent_matches[0] | adjacent_matches[1]
    return salted.select(
        *pairs.columns, rank.alias("name"), maybe_duplicate.alias("shared")
    )


def _build_rank_pairs(ranked: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's current rank with the rank ``offset`` symbols ahead, or 0 past the end."""
    sequence_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("position")
    tail = F.when(
        F.col("remaining") > offset, F.lead("name", offset).over(sequence_window)
    ).otherwise(0)
    passthrough_cols = (*POSITION_KEY, "segment_length", "remaining", "names")
    return stored(
        ranked.select(
            *passthrough_cols, F.col("name").alias("head"), tail.alias("tail")
        )
    )


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Return each segment suffix with its ``remaining`` length and per-level ranks (``names``).

    Sorting by ``names`` gives the suffix array.
    """
    symbols = stored(symbols)
    sequence_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("position")
    segment_window = Window.partitionBy(*SEQUENCE_KEY, "gaps")
    first_level = (
        _rank_pairs(symbols, symbols.count())
        .where("shared")
        .repartition(*SEQUENCE_KEY)
        .dropDuplicates([*POSITION_KEY, "name"])
        .withColumn("gaps", F.col("position") - F.row_number().over(sequence_window))
        .withColumn("segment_length", F.count("*").over(segment_window))
        .withColumn(
            "remaining", F.max("position").over(segment_window) - F.col("position") + 1
        )
        .withColumn("names", F.array("name"))
    )
    level = _build_rank_pairs(first_level, 1)
    prefix_len = 1
    finished = []
    passes_needed = F.length(F.ltrim(F.bin(F.col("segment_length") - 1), F.lit("0")))
    rows_by_passes = dict(level.groupBy(passes_needed).count().collect())
    for pass_index in range(max(rows_by_passes, default=0)):
        finished.append(level.where(F.col("segment_length") <= prefix_len))
        num_rows = sum(
            count for passes, count in rows_by_passes.items() if passes > pass_index
        )
        ranked = _rank_pairs(
            level.where(F.col("segment_length") > prefix_len), num_rows
        )
        prefix_len *= 2
        level = _build_rank_pairs(
            ranked.withColumn("names", F.array_append("names", F.col("name"))),
            prefix_len,
        )
    return reduce(DataFrame.unionByName, finished, level).select(
        *POSITION_KEY, "remaining", "names"
    )


def _with_predecessors(suffixes: DataFrame, boundaries: Sequence[tuple]) -> DataFrame:
    """Sort suffixes into blocks, adding a row number (``turn``) and predecessor (``before``).

    A boundary suffix is replicated to the next block only to be its first row's predecessor.
    """
    own_block = F.shiftright("zone", 1)
    replica_block = F.shiftright(F.col("zone") + 1, 1)
    block_window = Window.partitionBy("block").orderBy(*_SORT_KEY)
    predecessor = F.lag(F.struct(*suffixes.columns)).over(block_window)
    return (
        suffixes.withColumn("zone", zone(boundaries, *_SORT_KEY))
        .withColumn("block", F.explode(F.sequence(own_block, replica_block)))
        .withColumns({"turn": F.row_number().over(block_window), "before": predecessor})
        .where(F.col("block") == own_block)
    )


def _position_key(col_prefix: str, offset: Column | int = 0) -> Column:
    position = (F.col(f"{col_prefix}position") + offset).cast("long").alias("position")
    return F.struct(*[f"{col_prefix}{name}" for name in SEQUENCE_KEY], position)


def lcp_array(suffixes: DataFrame, boundaries: Sequence[tuple]) -> DataFrame:
    """Return each suffix's ``block``, ``turn`` and LCP ``length`` with its predecessor.

    The levels with matching ranks bound the longest common prefix (LCP) within a factor of two.
    Symbols are then compared only where the LCP cannot be derived from the previous position's.
    This takes at most ``n log n`` comparisons (Karkkainen, Manzini and Puglisi, 2009).
    """
    matches = F.filter(
        F.zip_with("names", "before.names", lambda a, b: a == b), lambda x: x
    )
    prefix_len = F.pow(2, F.greatest(F.size(matches), F.lit(0))).cast("long")
    max_lcp = F.least("remaining", "before.remaining")
    lcp_bounds = stored(
        _with_predecessors(suffixes, boundaries).select(
            *(*POSITION_KEY, "block", "turn", _position_key("before.").alias("before")),
            F.least(F.shiftright(prefix_len, 1), max_lcp).alias("length"),
            F.least(prefix_len - 1, max_lcp).alias("at_most"),
        )
    )
    sequence_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("position")
    shifted_pair = F.lag(
        F.array(_position_key("", 1), _position_key("before.", 1))
    ).over(sequence_window)
    is_reducible = shifted_pair.eqNullSafe(
        F.array(_position_key(""), _position_key("before."))
    )
    unresolved = (
        lcp_bounds.where("length < at_most")
        .withColumn("leader", F.when(~is_reducible, F.col("position")))
        .withColumn("leader", F.max("leader").over(sequence_window))
    )
    symbols = suffixes.select(_position_key(""), F.col("names")[0])
    first_mismatch = F.min(
        F.when(F.col("symbol") != F.col("other_symbol"), F.col("offset"))
    )
    match_end = F.col("leader") + F.coalesce(first_mismatch, F.max("at_most"))
    match_ends = (
        unresolved.where("position = leader")
        .withColumn("offset", F.explode(F.sequence("length", F.col("at_most") - 1)))
        .withColumn("here", _position_key("", F.col("offset")))
        .withColumn("there", _position_key("before.", F.col("offset")))
        .join(symbols.toDF("here", "symbol"), "here")
        .join(symbols.toDF("there", "other_symbol"), "there")
        .groupBy(*SEQUENCE_KEY, "leader")
        .agg(match_end.alias("end"))
    )
    resolved = unresolved.join(match_ends, [*SEQUENCE_KEY, "leader"])
    columns = (*POSITION_KEY, "block", "turn")
    exact = lcp_bounds.where("length = at_most").select(*columns, "length")
    return exact.union(resolved.selectExpr(*columns, "end - position"))


def _close_lcp_intervals(suffixes: Iterable[tuple], whole: bool) -> Iterator[tuple]:
    """Traverse the LCP intervals of a suffix array partition bottom-up.

    An open interval is represented by its earliest suffix. When two merge into their parent, the
    later one is finalized: the parent's depth is its longest match with any earlier position.
    Unless the partition is the ``whole`` array, suffixes whose intervals extend beyond it are
    emitted as unresolved, and form a much smaller suffix array with the same structure.
    """
    stack: list[tuple[tuple, int]] = []
    # Sentinel: the empty tuple sorts before every position, and its LCP of 0 closes all intervals.
    for row in chain(suffixes, [(0,)] if whole else []):
        suffix, lcp = row[:-1], row[-1]
        while stack:
            top, depth = stack[-1]
            dominated_by_next = lcp >= depth and suffix < top
            dominated_by_previous = (
                depth >= lcp and len(stack) > 1 and stack[-2][0] < top
            )
            if not (dominated_by_next or dominated_by_previous):
                break
            if max(lcp, depth):
                yield *top, max(lcp, depth), True
            stack.pop()
            lcp = min(lcp, depth)
        stack.append((suffix, lcp))
    if not whole:
        yield from ((*suffix, depth, False) for suffix, depth in stack)


def _sweep_blocks(lcp_df: DataFrame, num_blocks: int, span: int) -> DataFrame:
    """Close LCP intervals within partitions of ``span`` consecutive blocks, one task each."""

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches, *POSITION_KEY, "block", "turn", "length")
        return to_batches(
            _close_lcp_intervals(rows, whole=span >= num_blocks), _SWEEP_SCHEMA
        )

    return (
        lcp_df.repartitionById(
            (num_blocks - 1) // span + 1, F.floor(F.col("block") / span).cast("int")
        )
        .sortWithinPartitions("block", "turn")
        .mapInArrow(sweep_partition, from_arrow_schema(_SWEEP_SCHEMA))
    )


def find_longest_previous_matches(
    symbols: DataFrame, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``length`` of each position's longest match starting at an earlier position.

    ``symbols`` has each symbol's ``POSITION_KEY`` and its 128-bit value in ``head`` and ``tail``.
    Positions are ordered by their key columns, and those with no earlier match are omitted.

    Regardless of size, a partition leaves one unresolved suffix per interval open at its edges.
    These are tree-merged, so no task reads the output of more than ``fan_in`` others.
    """
    if fan_in < 2:
        raise ValueError("At least two stretches must be merged at a time")
    suffixes = rank_suffixes(symbols)
    boundaries = sample_range_boundaries(suffixes.select(*_SORT_KEY), suffixes.count())
    lcp_df = lcp_array(suffixes, boundaries)
    num_blocks = len(boundaries) + 1
    span = 1
    resolved = []
    while span < num_blocks:
        sweep_df = stored(_sweep_blocks(lcp_df, num_blocks, span))
        resolved.append(sweep_df.where("settled"))
        lcp_df = sweep_df.where("NOT settled")
        span = span * fan_in
    return reduce(
        DataFrame.union, resolved, _sweep_blocks(lcp_df, num_blocks, span)
    ).select(*POSITION_KEY, "length")
