"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

With each set's shingles sorted by ascending frequency, two similar sets must share a shingle in
their short prefixes. Based on Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012):

1. Shingles that occur once are dropped from the prefixes, which leaves most prefixes empty.
2. Sets are grouped by size and prefix. Equivalent sets are deduplicated to one member: these are
   similar sets that differ at most in shingles that occur once, such as copies or templated pages.
3. Groups that share a prefix shingle are partitioned into blocks of bounded size. A tile is one
   block, or a pair of blocks that still share such a shingle.
4. Each tile filters its group pairs by size and prefix, expands the candidates to their members,
   and verifies those against their full shingle sets.

Blocking affects only where a pair is compared, never whether it is. Counting the links in a large
cluster of near-duplicates requires all its tiles. If only components are needed, the cluster is
first connected along a tree of tiles, and pairs already known to be connected are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedlens.llm.batches import groups, coalesce_batches, iter_rows
from feedlens.llm.components import (
    FOREST,
    build_spanning_forest,
    find_component_roots,
    with_components,
)
from feedlens.llm.frames import id_from_key, row_key, with_group_aggregates
from feedlens.llm.shingles import SHARD_BYTES, map_with_frequencies, shingle_set
from feedlens.session import materialize, stored

BLOCK_SHINGLES = 400_000
# Minimum weight of a set when sizing blocks, which also bounds the number of sets per block.
MIN_WEIGHT = 500
# Above this many blocks, connecting a home group first is cheaper than comparing all its tiles.
CROWD_BLOCKS = 6

_SETS = pa.schema(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "indexed": pa.int32(),
        "top_frequency": pa.int64(),
        "text": pa.string(),
    }
)


def _to_bit_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per element that occurs in multiple sets."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[element_ids]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    rows = np.arange(len(sets)).repeat([*map(len, sets)])[is_shared]
    bits = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (rows, columns // 64), 1 << (columns % 64).astype(np.uint64))
    return bits


@dataclass(frozen=True)
class _JaccardMatcher:
    """The per-task steps of the join, for a given shingle width and threshold."""

    width: int
    threshold: Fraction

    def describe(
        self,
        text: str,
        shingles: np.ndarray,
        tokens: np.ndarray,
        frequencies: np.ndarray,
    ) -> tuple:
        """Return a set's ``_SETS`` row, with only the size filled in if it cannot have a match.

        The smaller set of a pair must share one of its first ``indexed`` prefix tokens. Equivalent
        sets get the same digest. They overlap any other set equally, so one can represent them all.
        """
        size = len(shingles)
        n_singletons = int((frequencies == 1).sum())
        prefix_end = min(size, size - math.ceil(self.threshold * size) + 1)
        if n_singletons >= prefix_end:
            return size, None, None, None, None, None
        index_end = (
            size - math.ceil(2 * self.threshold / (1 + self.threshold) * size) + 1
        )
        prefix = np.argsort(frequencies, kind="stable")[n_singletons:prefix_end]
        n_indexed = max(index_end - n_singletons, 0)
        top_frequency = frequencies[prefix[-1]]
        can_ignore_singletons = size - n_singletons >= self.threshold * (
            size + n_singletons
        )
        digest = xxh3_128_digest(
            shingles[frequencies > 1] if can_ignore_singletons else shingles, size
        )
        return size, digest, tokens[prefix], n_indexed, top_frequency, text

    def links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of similar pairs. Two-block tiles yield only cross-block pairs."""
        keys = list(iter_rows([tile], "n_shingles", "prefix", "indexed"))
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        keys = [keys[row] for row in order]
        starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        member_counts = np.diff([*starts, len(keys)])
        sizes = tile["n_shingles"].to_numpy()[order]
        blocks = tile["block"].to_numpy()[order]
        is_cross_block = tile["low"][0] != tile["high"][0]

        prefixes = [np.array(keys[start][1]) for start in starts]
        index_prefixes = [
            prefix[: keys[start][2]] for prefix, start in zip(prefixes, starts)
        ]
        prefix_bits, index_bits = np.split(
            _to_bit_matrix([*prefixes, *index_prefixes]), 2
        )
        texts = tile["text"].take(order).to_pylist()
        set_bits = _to_bit_matrix([shingle_set(text, self.width) for text in texts])

        numerator, denominator = self.threshold.as_integer_ratio()
        group_set_sizes, matches = sizes[starts], []
        for group, (start, end) in enumerate(pairwise([*starts, len(keys)])):
            is_candidate = (index_bits[: group + 1] & prefix_bits[group]).any(axis=1)
            is_candidate &= (
                denominator * group_set_sizes[: group + 1] >= numerator * sizes[start]
            )
            candidates = np.flatnonzero(is_candidate.repeat(member_counts[: group + 1]))
            for row in range(start, end):
                others = candidates[
                    (candidates < row)
                    & ((blocks[candidates] != blocks[row]) == is_cross_block)
                ]
                overlap = np.bitwise_count(set_bits[others] & set_bits[row]).sum(
                    1, np.int64
                )
                union = sizes[others] + sizes[row] - overlap
                matches.append(others[denominator * overlap >= numerator * union])
        return order.repeat([*map(len, matches)]), order[np.concatenate(matches)]


def _assign_home_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share a prefix token with another set, each with its ``home`` group.

    A group's home is the smallest group id that it shares a token with. This co-locates
    near-duplicates, so most sets are sent to a single tile.
    """
    grouped = distinct_sets.withColumn("group", F.xxhash64("n_shingles", "prefix"))
    postings = (
        grouped.groupBy("group", "prefix", "indexed")
        .agg(F.count("*").alias("members"))
        .select(
            "group", "members", "indexed", F.posexplode("prefix").alias("turn", "token")
        )
    )
    can_link = (F.sum("members") > 1) & F.bool_or(F.col("turn") < F.col("indexed"))
    aggregates = [F.min("group").alias("home"), can_link.alias("can_link")]
    shared_postings = with_group_aggregates(
        postings, ["token"], "group", *aggregates, having="can_link"
    )
    home_groups = shared_postings.groupBy("group").agg(
        F.min("home").alias("home"), F.lit(False).alias("connected")
    )
    return grouped.join(home_groups, "group").drop("group", "digest")


def _part_count(block_shingles: int) -> Column:
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT))
    return F.ceil(F.sum(weight) / block_shingles).alias("parts")


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each home group into ``parts``, adding each set's ``part`` and ``block``."""
    return materialize(
        with_group_aggregates(sets, ["home"], "node", _part_count(block_shingles))
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("block", F.xxhash64("home", "part"))
    )


def _assign_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each set once for its own block, and once per block that may contain a match.

    A home group marked ``connected`` is treated as one unit (``party``) and has no internal tiles.
    """
    size = F.col("n_shingles")
    is_indexed = F.bool_or(F.col("turn") < F.col("indexed"))
    unit_id = F.expr("if(connected, home, block) AS party")
    size_ranges = (
        sets.select(
            unit_id,
            "block",
            size,
            "indexed",
            F.posexplode("prefix").alias("turn", "token"),
        )
        .groupBy("token", "party", "block")
        .agg(
            F.min(size).alias("least"),
            F.max(size).alias("most"),
            is_indexed.alias("indexed"),
        )
    )
    indexed_ranges = size_ranges.filter("indexed").selectExpr(
        "token", "party AS opposite", "struct(*) AS other"
    )
    numerator, denominator = threshold.as_integer_ratio()
    tiles = (
        size_ranges.join(indexed_ranges.drop("other").distinct(), "token")
        .filter("party != opposite")
        .join(indexed_ranges, ["token", "opposite"])
        .filter(
            f"other.least <= most AND {denominator} * other.most >= {numerator} * least"
        )
        .selectExpr(
            "least(block, other.block) AS low", "greatest(block, other.block) AS high"
        )
        .distinct()
        .withColumn("block", F.explode(F.array("low", "high")))
    )
    single_block_tiles = sets.filter("NOT connected").withColumns(
        {"low": F.col("block"), "high": F.col("block")}
    )
    return single_block_tiles.unionByName(sets.join(tiles, "block"))


def _verified(tiles: DataFrame, similarity: _JaccardMatcher) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_tables = groups(batches, "low", "high")
        return coalesce_batches(
            build_spanning_forest(tile, *similarity.links(tile)) for tile in tile_tables
        )

    partitioned = tiles.repartition("low", "high").sortWithinPartitions("low", "high")
    return partitioned.mapInArrow(verify_partition, FOREST)


def _build_spanning_forests(
    sets: DataFrame, similarity: _JaccardMatcher, block_shingles: int
) -> DataFrame:
    """Build forests that give the exact components, but not all links of large home groups."""
    large_groups = sets.filter(F.col("parts") > CROWD_BLOCKS)
    part = F.col("part")
    if large_groups.isEmpty():
        return _verified(_assign_tiles(sets, similarity.threshold), similarity)
    children = F.array_distinct(F.array(part, 2 * part, 2 * part + 1))
    tree_tiles = (
        large_groups.withColumn("child", F.explode(children))
        .filter("child < parts")
        .withColumn("low", F.xxhash64("home", F.shiftright("child", 1)))
        .withColumn("high", F.xxhash64("home", "child"))
    )
    initial_forests = stored(_verified(tree_tiles, similarity))
    node_roots = large_groups.select("node", "n_shingles").join(
        find_component_roots(initial_forests), "node"
    )
    large_components = with_group_aggregates(
        node_roots, ["root"], "node", _part_count(block_shingles), having="parts > 1"
    )
    regrouped = (
        sets.join(large_components.select("node", "root"), "node", "left")
        .withColumn("connected", F.isnotnull("root"))
        .withColumn("home", F.expr("if(connected, xxhash64(root), home)"))
        .drop("root", "parts")
    )
    remaining_tiles = _assign_tiles(
        _assign_blocks(regrouped, block_shingles), similarity.threshold
    )
    return initial_forests.union(_verified(remaining_tiles, similarity))


def _find_components(
    docs: DataFrame,
    threshold: float,
    width: int,
    count_links: bool,
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie between 0 and 1, and the width be positive"
        )
    similarity = _JaccardMatcher(width, Fraction(threshold).limit_denominator())
    sets = materialize(
        map_with_frequencies(docs, width, similarity.describe, _SETS, shard_bytes)
    )
    first_values = [
        F.first(name).alias(name) for name in _SETS.names if name != "digest"
    ]
    distinct_sets = materialize(
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("key").alias("node"), F.count("*").alias("copies"), *first_values)
    )
    # A set whose prefix tokens occur only in its equivalent sets cannot match any other set.
    candidates = _assign_blocks(
        _assign_home_groups(distinct_sets.filter("top_frequency != copies")),
        block_shingles,
    )
    if count_links:
        forests = _verified(_assign_tiles(candidates, similarity.threshold), similarity)
    else:
        forests = _build_spanning_forests(candidates, similarity, block_shingles)
    members = sets.select(
        "key", id_from_key(F.col("key")).alias("doc_id"), "n_shingles", "digest"
    )
    components = with_components(members, distinct_sets, forests, "doc_id")
    link_columns = ["n_links"] if count_links else []
    return components.select(
        "key", "doc_id", "n_shingles", "component_id", *link_columns
    )


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    count_links: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Each row gets ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and, with ``count_links``, ``n_links`` (the number of other rows linked directly).
    The threshold is inclusive. Shingles are compared by 64-bit hashes.

    A null text or one without words has no shingles and is never linked. Duplicate rows link to
    each other, null ids sort last, texts may have any length, and other columns are ignored.
    """
    return _find_components(
        docs, threshold, width, count_links, shard_bytes, block_shingles
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    # Let the table's actual size decide whether it is broadcast, which avoids shuffling the texts.
    duplicate_keys = stored(
        _find_components(docs, threshold, width, count_links=False)
        .groupBy("key", F.expr("doc_id <=> component_id AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    rows = docs.select(
        row_key("doc_id", "text").alias("key"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    keep_once_keys = duplicate_keys.filter("stays")
    if not keep_once_keys.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(keep_once_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
