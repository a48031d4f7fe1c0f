"""Cluster users by behaviour with k-means.

A single k-means run often converges to a poor local optimum. To avoid this, Spark first groups the
users into many micro-clusters, whose centroids are cheap to cluster on the driver with many
restarts. The best result is then refined on all users.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from clicksieve.operators.users import RATE_COLUMNS, flag_rate_aggs
from clicksieve.storage.scratch import materialize

FEATURES = (*RATE_COLUMNS, "log_requests", "log_queries", "log_ips")

_FINE_CLUSTERS_EACH = 10
_STARTS = 40
_MAX_STEPS = 1000
# Convergence tolerance: refinement stops when at most this fraction of users would be reassigned.
_SETTLED = 0.002


def build_behavior_features(flagged_requests: DataFrame) -> DataFrame:
    """Compute ``n_requests`` and ``FEATURES`` per user from requests with flag columns."""
    features = flagged_requests.groupBy("user_id").agg(
        count("*").alias("n_requests"),
        *flag_rate_aggs(),
        log(count("*")).alias("log_requests"),
        log(count_distinct("query_text")).alias("log_queries"),
        log1p(count_distinct("ip")).alias("log_ips"),
    )
    return features.fillna(0.0)


def cluster_users(features: DataFrame, n_clusters: int = 6, seed: int = 0) -> DataFrame:
    """Add each user's ``cluster_id`` and ``distance`` to the cluster mean in standardized units."""
    points = _standardize_features(materialize(features))
    if points.isEmpty():
        return points.drop("point").withColumns(
            {"cluster_id": lit(0), "distance": lit(0.0)}
        )
    centroids, means = _refine_centroids(
        points, _init_centroids(points, n_clusters, seed)
    )
    distance = sqrt(_squared_distances(means)[col("cluster_id")])
    assigned = points.withColumn("cluster_id", _nearest_centroid(centroids))
    return assigned.withColumn("distance", distance).drop("point")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size and mean feature values of each cluster."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("n_users"), *(avg(name).alias(name) for name in FEATURES)
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    stats = features.agg(
        *(
            struct(avg(name), stddev_pop(name), F.max(name) > F.min(name))
            for name in FEATURES
        )
    ).first()
    z_scores = (
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats, strict=True)
    )
    return features.withColumn("point", array(*z_scores))


def _init_centroids(points: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=_FINE_CLUSTERS_EACH * n_clusters, maxIter=3, seed=seed, solver="row"
    )
    model = kmeans.fit(vectors)
    sizes = np.array(
        model.summary.clusterSizes[: len(model.clusterCenters())], dtype=float
    )
    micro_centroids, sizes = (
        np.array(model.clusterCenters())[sizes > 0],
        sizes[sizes > 0],
    )
    if len(micro_centroids) <= n_clusters:
        return micro_centroids
    rng = np.random.default_rng(seed)
    trials = [
        _run_weighted_kmeans(micro_centroids, sizes, n_clusters, rng)
        for _ in range(_STARTS)
    ]
    return min(trials, key=lambda trial: trial[0])[1]


def _run_weighted_kmeans(
    micro_centroids: np.ndarray,
    sizes: np.ndarray,
    n_clusters: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the micro-clusters and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((micro_centroids[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(micro_centroids, size=1, p=sizes / sizes.sum())
    while len(centroids) < n_clusters:
        costs = sizes * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(micro_centroids, p=costs / costs.sum())]
        )
    for _ in range(_MAX_STEPS):
        nearest = squared_distances(centroids).argmin(axis=1)
        weights = (nearest == np.unique(nearest)[:, None]) * sizes
        prev_centroids, centroids = centroids, weights @ micro_centroids / weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centroids, centroids):
            return float(sizes @ squared_distances(centroids).min(axis=1)), centroids
    raise RuntimeError(f"the starting centres did not settle in {_MAX_STEPS} steps")


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all users until convergence.

    Returns the centroids used for assignment and the means of the resulting clusters.
    """
    means, _ = _lloyd_step(points, centroids, centroids)
    for _ in range(_MAX_STEPS):
        next_means, reassigned_fraction = _lloyd_step(points, means, centroids)
        if reassigned_fraction <= _SETTLED:
            return centroids, means
        centroids, means = means, next_means
    raise RuntimeError(f"the clusters did not settle in {_MAX_STEPS} steps")


def _lloyd_step(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster means and the fraction of users reassigned since ``prev_centroids``."""
    mean = array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))
    clusters = (
        points.select(
            "point",
            _nearest_centroid(centroids).alias("now"),
            _nearest_centroid(prev_centroids).alias("before"),
        )
        .groupBy("now")
        .agg(
            mean.alias("mean"),
            count("*").alias("size"),
            count_if(col("now") != col("before")).alias("moved"),
        )
        .collect()
    )
    means = centroids.copy()
    for cluster in clusters:
        means[cluster.now] = cluster.mean
    return means, sum(row.moved for row in clusters) / sum(row.size for row in clusters)


def _squared_distances(centroids: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids.tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
