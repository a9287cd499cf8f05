"""Find near-duplicate embeddings using random-hyperplane LSH and exact cosine similarity.

Each hash bit records which side of a random hyperplane a vector lies on. Two vectors agree on a bit
with probability ``1 - angle / pi`` (Charikar, 2002). Several bits form a vector's bucket code in one
hash table, and the codes of all tables form its sketch.

Identical vectors are deduplicated first, and only their sketches are replicated to every table. A
full vector is shuffled only to buckets where its sketch first collides with a similar one. Large
buckets are split into blocks that are compared pairwise, so task size stays bounded without
capping any bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import groups, coalesce_batches
from feedlens.llm.components import FOREST, build_spanning_forest, with_components
from feedlens.llm.frames import row_key, with_group_aggregates
from feedlens.session import materialize

BUCKET_VECTORS = 64
BLOCK_VECTORS = 512
MIN_BITS = 6

_BUCKET = ("label", "dimensions", "table", "code")
_TILE = (*_BUCKET, "low", "high")


@dataclass(frozen=True)
class SignHashing:
    """LSH parameters: the sketch dimensions and the maximum Hamming distance of a candidate pair."""

    bits: int
    tables: int
    max_differing: float
    seed: int

    @classmethod
    def for_recall(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> SignHashing:
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate``.

        Half of ``miss_rate`` is allocated to pairs that share no bucket. The other half covers pairs
        that exceed the maximum Hamming distance, whose probability Bernstein's inequality bounds.
        """
        bits = max(MIN_BITS, (num_vectors // BUCKET_VECTORS).bit_length())
        flip_prob = max(math.acos(threshold) / math.pi, 1e-6)
        neg_log_miss = -math.log(miss_rate / 2)
        tables = math.ceil(neg_log_miss / -math.log1p(-((1 - flip_prob) ** bits)))
        mean_flips = bits * tables * flip_prob
        return cls(
            bits,
            tables,
            mean_flips
            + math.sqrt(2 * mean_flips * neg_log_miss)
            + 2 * neg_log_miss / 3,
            seed,
        )

    def sketches(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's concatenated bucket codes, padded to whole bytes per table."""
        sketches = np.empty(len(vectors), object)
        lengths = pc.list_value_length(vectors).to_numpy()
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            matrix, rng = _to_scaled_matrix(
                vectors.take(row_indices)
            ), np.random.default_rng(self.seed)
            hyperplanes = rng.standard_normal((self.tables, length, self.bits))
            codes = np.hstack(
                [
                    np.packbits(matrix @ projection > 0, axis=1)
                    for projection in hyperplanes
                ]
            )
            sketches[row_indices] = [code.tobytes() for code in codes]
        return pa.array(sketches, pa.binary())

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs within the maximum Hamming distance, skipping those other tiles cover."""
        packed = b"".join(tile["sketch"].to_pylist())
        sketches = np.frombuffer(packed, np.uint8).reshape(len(tile), -1)
        signs = np.unpackbits(sketches, axis=1).astype(np.float32) * 2 - 1
        is_candidate = signs @ signs.T >= signs.shape[1] - 2 * self.max_differing
        if tile["low"][0] != tile["high"][0]:
            blocks = tile["block"].to_numpy()
            is_candidate &= blocks[:, None] != blocks
        left, right = np.nonzero(np.triu(is_candidate, 1))
        codes = sketches.reshape(len(tile), self.tables, -1)
        for earlier_table in range(tile["table"][0].as_py() if len(left) else 0):
            no_collision = (
                codes[left, earlier_table] != codes[right, earlier_table]
            ).any(axis=1)
            left = left[no_collision]
            right = right[no_collision]
        return left, right


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two so squares cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_tiles(
    distinct_df: DataFrame, lsh: SignHashing, block_vectors: int
) -> DataFrame:
    """Replicate each sketch to every tile it belongs to, dropping single-vector buckets."""

    @F.arrow_udf("binary")
    def compute_sketch(vectors: pa.Array) -> pa.Array:
        return lsh.sketches(vectors)

    code_bytes = math.ceil(lsh.bits / 8)
    bucketed_df = (
        distinct_df.select(
            "node", "label", "dimensions", compute_sketch("embedding").alias("sketch")
        )
        .withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(lsh.tables - 1))))
        .withColumn(
            "code", F.substring("sketch", F.col("table") * code_bytes + 1, code_bytes)
        )
    )
    collisions_df = with_group_aggregates(
        bucketed_df, _BUCKET, "node", F.count("*").alias("size"), having="size > 1"
    )
    num_blocks = F.ceil(F.col("size") / block_vectors)
    return (
        collisions_df.withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE, "block", "node", "sketch")
    )


def _build_spanning_forests(
    distinct_df: DataFrame, lsh: SignHashing, threshold: float, block_vectors: int
) -> DataFrame:
    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, *_TILE):
            left, right = lsh.candidates(tile)
            if len(left):
                yield from tile.take(np.union1d(left, right)).to_batches()

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, *_TILE):
            left, right = lsh.candidates(tile)
            matrix = _to_scaled_matrix(tile["embedding"])
            dot_products = matrix @ matrix.T
            squared_norms = dot_products.diagonal()
            is_match = (
                dot_products[left, right]
                / np.sqrt(squared_norms[left] * squared_norms[right])
                >= threshold
            )
            yield build_spanning_forest(tile, left[is_match], right[is_match])

    tiles_df = _assign_tiles(distinct_df, lsh, block_vectors)
    return (
        tiles_df.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(
            lambda batches: coalesce_batches(filter_candidates(batches)),
            tiles_df.schema,
        )
        .join(distinct_df.select("node", "copies", "embedding"), "node")
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(
            lambda batches: coalesce_batches(verify_candidates(batches)), FOREST
        )
    )


def find_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and
    ``kept`` (whether the row has that id) for each row. Pairs below the threshold are never linked.
    A pair at the threshold is missed with probability at most ``miss_rate`` regardless of table size,
    and more similar pairs are missed far less often.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are never linked. Duplicate rows link to each
    other, null ids sort last, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.struct(
        *[F.xxhash64(F.lit(hash_seed), "label", "embedding") for hash_seed in range(2)]
    )
    embeddings_df = vectors_df.select(
        F.col("vec_id").cast("long"), "label", "embedding"
    )
    embeddings_df = embeddings_df.withColumn("digest", F.when(is_valid, digest))
    members_df = materialize(embeddings_df.select("vec_id", "digest"))
    distinct_df = materialize(
        embeddings_df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumns({"digest": digest, "dimensions": F.size("embedding")})
        .withColumn("node", row_key("vec_id", "digest"))
    )
    max_vectors_per_label = (
        distinct_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = SignHashing.for_recall(max_vectors_per_label, threshold, miss_rate, seed)
    forests_df = _build_spanning_forests(distinct_df, lsh, threshold, block_vectors)
    components_df = with_components(members_df, distinct_df, forests_df, "vec_id")
    return components_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
