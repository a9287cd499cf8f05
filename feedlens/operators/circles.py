"""Find circles: connected components of the mutual messaging graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.skew import with_group_aggregate
from feedlens.operators.spines import explode_records
from feedlens.session import materialize, stored


def get_mutual_edges(messages: DataFrame) -> DataFrame:
    """Return pairs of distinct users who messaged each other, as ``high`` and ``low`` IDs."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    return (
        messages.filter(sender != receiver)
        .groupBy(
            F.greatest(sender, receiver).alias("high"),
            F.least(sender, receiver).alias("low"),
        )
        .agg((F.min(sender) != F.max(sender)).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_records([{"node": high, "other": low}, {"node": low, "other": high}])
    )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    aggregates = [F.count("*").alias("contacts"), F.min("other").alias("least")]
    return _symmetrize_edges(edges).groupBy("node").agg(*aggregates)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_endpoint = F.least("node", "other")
    with_min = with_group_aggregate(
        _symmetrize_edges(edges),
        "least",
        F.min,
        min_endpoint,
        key="node",
        member="other",
    )
    return with_min.filter(F.col("other") > F.col("node")).selectExpr(
        "other AS high", "least AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregate(
        edges, "least", F.min, F.col("low"), key="high", member="low"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbour."""
    not_converged = (F.col("least") < F.col("node")) & (F.col("contacts") > 1)
    return _aggregate_neighbours(edges).filter(not_converged).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each node points to the smallest node in its connected component.

    Alternates the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and the number of iterations is logarithmic in graph size.
    """
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges).distinct()))
    return edges


def messenger_circles(messages: DataFrame) -> DataFrame:
    """Return the contact count, circle ID and circle size of each user with a mutual contact.

    The circle ID is the smallest user ID in the circle.
    """
    edges = materialize(get_mutual_edges(messages))
    members = (
        _aggregate_neighbours(edges)
        .join(find_connected_components(edges).toDF("node", "root"), "node", "left")
        .selectExpr("node AS user_id", "contacts", "coalesce(root, node) AS circle_id")
    )
    return with_group_aggregate(
        members, "circle_size", F.sum, F.lit(1), key="circle_id", member="user_id"
    ).select(*members.columns, "circle_size")
