"""Cluster users by their usage totals with k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.measures import ADS, messages_sent, view_and_like_counts
from feedlens.operators.stats import ConvergenceError
from feedlens.session import materialize, run_concurrently

USAGE = ["active_days", "views", "likes", "messages_sent"]
NUM_CLUSTERS = 4
NUM_STARTS = 4
MAX_ITERATIONS = 500
# Centroid movement within this tolerance is only floating-point rounding error from summation.
ROUNDING_TOLERANCE = 1e-10

Centroid = list[float]


def aggregate_user_usage(events: DataFrame) -> DataFrame:
    """Aggregate each user's totals over both logs and flag users with any event from ads."""
    return events.groupBy("user_id").agg(
        F.count_distinct("date").alias("active_days"),
        *view_and_like_counts(),
        messages_sent().alias("messages_sent"),
        F.bool_or(F.col("source").eqNullSafe(ADS)).alias("from_ads"),
    )


def _log_features() -> Column:
    """Log-transform the usage totals so a few very active users do not dominate the clusters."""
    return F.array(*[F.log1p(name) for name in USAGE]).alias("point")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the index of the centroid nearest to ``point``."""
    point = F.col("point")
    distances = F.array(
        *[
            sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centroids(
    usage: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> list[Centroid]:
    """Return the lowest-cost centroids from several k-means runs, least active first.

    Users with equal totals are collapsed into one weighted point to make iterations cheaper. Each
    run continues until no user changes cluster, or raises ``ConvergenceError`` at ``MAX_ITERATIONS``.
    """
    # Sort because MLlib's choice of initial centroids depends on row order.
    usage_counts = usage.groupBy(*USAGE).count().sortWithinPartitions(*USAGE)
    points = materialize(usage_counts.select(_log_features(), "count"))
    first_points = [row.point for row in points.take(num_clusters + 1)]
    if len(first_points) <= num_clusters:
        return sorted(first_points, key=sum)
    vectors = points.withColumn("features", array_to_vector(F.col("point")))

    def fit(run_index: int) -> tuple[float, list[Centroid]]:
        kmeans = KMeans(
            k=num_clusters, weightCol="count", initSteps=3, seed=seed + run_index
        )
        model = (
            kmeans.setTol(ROUNDING_TOLERANCE).setMaxIter(MAX_ITERATIONS).fit(vectors)
        )
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The clusters were still moving after {MAX_ITERATIONS} passes"
            )
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    _, best_centroids = min(
        run_concurrently(
            usage.sparkSession, [partial(fit, n) for n in range(NUM_STARTS)]
        )
    )
    return sorted(best_centroids, key=sum)


def with_cluster(usage: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid."""
    return (
        usage.select("*", _log_features())
        .withColumn("cluster", _nearest_centroid(centroids))
        .drop("point")
    )


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, share of users from ads and mean log-transformed usage."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("users"),
        F.avg(F.col("from_ads").cast("double")).alias("ads_share"),
        *[F.avg(F.log1p(name)).alias(f"mean_log_{name}") for name in USAGE],
    )
