"""k-means for a few standardised features, with a result that does not depend on partitioning.

MLlib initialises from a per-partition sample, so a different file layout yields different clusters, and it
runs only one initialisation. This implementation runs many initialisations on a coarse histogram of all
rows, then refines the best one with Lloyd's algorithm on the full data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_INITIALIZATIONS = 20
# Histogram bins widen away from the mean: 24 per feature cover ten standard deviations on either side, and
# 116 cover a million. This keeps the histogram to a few thousand cells regardless of row count.
BINS_PER_UNIT = 4
MAX_MISASSIGNED_FRACTION = 0.002


def with_cluster(
    df: DataFrame, features: Sequence[str], k: int, output_col: str
) -> DataFrame:
    """Add a cluster ID from 0 to k - 1 to each row.

    No cluster is empty, and there are fewer than k only if there are fewer than k distinct points.
    `df` is scanned on every iteration and should be materialised.
    """
    # Round so that rows differing only by floating-point noise are not split up to fill an empty cluster.
    features = [f"round({feature}, 9)" for feature in features]
    bins = [F.floor(F.asinh(F.expr(feature)) * BINS_PER_UNIT) for feature in features]
    histogram = df.groupBy(*bins).agg(
        F.count("*"), *(F.round(F.avg(F.expr(feature)), 9) for feature in features)
    )
    cells = np.array(sorted(histogram.collect()), float).reshape(
        -1, 2 * len(features) + 1
    )[:, len(features) :]
    if not len(cells):
        return df.withColumn(output_col, F.lit(0))

    centroids = _initialize_centroids(cells[:, 1:], cells[:, 0], k)
    while True:
        assignments = df.withColumn(
            "_nearest", _find_nearest_centroid(features, centroids)
        )
        new_centroids = _update_centroids(assignments, features, k)
        is_misassigned = (
            F.col("_nearest.cluster")
            != _find_nearest_centroid(features, new_centroids)["cluster"]
        )
        convergence_stats = assignments.agg(
            F.avg(is_misassigned.cast("double")), F.count_distinct("_nearest.cluster")
        ).first()
        if convergence_stats[0] <= MAX_MISASSIGNED_FRACTION and convergence_stats[
            1
        ] == len(new_centroids):
            return assignments.withColumn(output_col, F.col("_nearest.cluster")).drop(
                "_nearest"
            )
        centroids = new_centroids


def _find_nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    def build_squared_distance_sql(centroid: np.ndarray) -> str:
        return " + ".join(
            f"pow({feature} - ({value:.17e}), 2)"
            for feature, value in zip(features, centroid)
        )

    candidates = (
        f"struct({build_squared_distance_sql(centroid)} AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _update_centroids(
    assignments: DataFrame, features: Sequence[str], k: int
) -> np.ndarray:
    """Return the cluster means. With fewer than k clusters, the point farthest from its centroid seeds a new one."""
    point = F.array(*map(F.expr, features))
    cluster_stats = assignments.groupBy("_nearest.cluster").agg(
        F.array(*(F.round(F.avg(F.expr(feature)), 12) for feature in features)).alias(
            "mean"
        ),
        F.max(F.struct("_nearest.distance", point.alias("point"))).alias("farthest"),
        (F.min(point) != F.max(point)).alias("is_mixed"),
    )
    clusters = sorted(cluster_stats.collect())
    means = [cluster.mean for cluster in clusters]
    seed_candidates = [
        cluster.farthest
        for cluster in clusters
        if cluster.is_mixed and cluster.farthest.point not in means
    ]
    return np.array(
        means + [max(seed_candidates).point]
        if seed_candidates and len(means) < k
        else means
    )


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs on weighted points."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        cost = np.inf
        while (new_cost := weights @ squared_distances(centroids).min(axis=1)) < cost:
            cost, labels = new_cost, squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    np.average(points, 0, weights * (labels == cluster_id))
                    for cluster_id in np.unique(labels)
                ]
            )
        return centroids[np.lexsort(centroids.T[::-1])]

    return min(
        (run_kmeans() for _ in range(NUM_INITIALIZATIONS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
