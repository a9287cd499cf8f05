"""Compute link counts and connected components from verified links without materializing every link.

Candidates are verified in tiles: a block of rows compared with itself or with one other block. A
tile emits only each row's link count and a spanning forest, so a large group of near-duplicates
is never expanded into all its pairs.

Each tile row represents ``copies`` input rows that link to each other and share the same neighbors.
Its ``node`` is the key of the first of those rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import KEY_TYPE, coalesce_batches
from feedlens.llm.frames import ROW_KEY_TYPE, id_from_key, salted_lookup_join
from feedlens.operators.circles import find_connected_components
from feedlens.session import stored

FOREST = f"node {ROW_KEY_TYPE}, links bigint, root {ROW_KEY_TYPE}"
EDGES_PER_TASK = 250_000


def _label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node in its connected component."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents


def build_spanning_forest(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the links between a tile's ``left`` and ``right`` row indices to ``FOREST`` rows."""
    nodes = tile["node"].combine_chunks().cast(KEY_TYPE)
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    sort_order = np.lexsort([nodes.field(name).to_numpy() for name in ("tag", "id")])
    rank = np.argsort(sort_order)
    root_indices = sort_order[
        _label_components(len(nodes), rank[left], rank[right])[rank]
    ]
    forest = pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes.take(root_indices)}
    )
    return forest.filter(link_counts > 0)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded batch of edges into star graphs with the same connected components."""
    for edges in coalesce_batches(batches, EDGES_PER_TASK):
        endpoints = pa.concat_arrays(
            [column.cast(KEY_TYPE) for column in edges.columns]
        )
        keys = np.column_stack(endpoints.flatten())
        _, first_indices, inverse_indices = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        root_indices = first_indices[
            _label_components(len(first_indices), *inverse_indices.reshape(2, -1))
        ]
        star_edges = pa.record_batch(
            {"high": endpoints.take(first_indices), "low": endpoints.take(root_indices)}
        )
        yield star_edges.filter(first_indices != root_indices)


def find_component_roots(forests_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the stored forests to its component's smallest node, ``root``.

    Each task first contracts its own partition, which reduces the number of passes over all edges.
    """
    edges_df = forests_df.filter("node != root").select("node", "root")
    coalesced_df = edges_df.coalesce(forests_df.count() // EDGES_PER_TASK + 1)
    star_edges_df = coalesced_df.mapInArrow(
        _contract_edges, f"high {ROW_KEY_TYPE}, low {ROW_KEY_TYPE}"
    )
    return find_connected_components(stored(star_edges_df)).toDF("node", "root")


def with_components(
    members_df: DataFrame, nodes_df: DataFrame, forests_df: DataFrame, id_column: str
) -> DataFrame:
    """Replace each input row's ``digest`` with the ``n_links`` and ``component_id`` of its node.

    Rows with a null digest have no node and are singletons. Each link must appear in only one forest.
    """
    forests_df = stored(forests_df)
    link_counts_df = forests_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = (
        nodes_df.join(link_counts_df, "node", "left")
        .join(find_component_roots(forests_df), "node", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            id_from_key(F.coalesce("root", "node")).alias("component_id"),
        )
    )
    singletons_df = members_df.filter("digest IS NULL").withColumns(
        {"n_links": F.lit(0), "component_id": F.col(id_column)}
    )
    joined_df = salted_lookup_join(
        members_df.filter("digest IS NOT NULL"), components_df, "digest", id_column
    )
    return joined_df.unionByName(singletons_df).drop("digest")
