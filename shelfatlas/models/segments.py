"""Cluster ZIPs by price profile using k-means.

MLlib provides the initial centroids. It may return too few, and its stopping criterion is centroid movement, so
the result is refined: missing clusters are seeded with the profile farthest from its centroid, and Lloyd
iterations continue until almost no ZIP changes cluster.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfatlas.functions.columns import matrix_literal
from shelfatlas.functions.statistics import MIN_SPAN
from shelfatlas.storage.scratch import checkpoint

_MAX_ITERATIONS = 100
_CONVERGENCE_RATIO = 0.995


def segment_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each ``zipcode`` with its ``segment`` and its ``distance`` to the segment centroid.

    There are ``k`` segments unless there are fewer distinct profiles, numbered from 1 in order of their lowest ZIP.
    """
    profiles = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        return profiles.selectExpr("zipcode", "1 AS segment", "0D AS distance")

    # The default solver fails when there are fewer than k distinct profiles.
    centroids = (
        KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3, solver="row")
        .fit(profiles)
        .clusterCenters()
    )
    for _ in range(_MAX_ITERATIONS):
        assignments = profiles.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).select("*", "nearest.*")
        clusters = _summarize_clusters(assignments)
        centroids = [cluster["mean"] for cluster in clusters]
        farthest_point = max(cluster["misfit"] for cluster in clusters)
        if len(clusters) < k and farthest_point["distance"] > MIN_SPAN:
            centroids.append(farthest_point["profile"])
            continue
        segment_id = F.array_position(
            F.lit([cluster["cluster"] for cluster in clusters]), F.col("cluster")
        ).cast("int")
        segments = assignments.select(
            "zipcode",
            segment_id.alias("segment"),
            _centroid_distances(centroids).alias("distances"),
        )
        segments = segments.selectExpr(
            "*", "element_at(distances, segment) AS distance"
        )
        if (
            segments.selectExpr("avg(int(distance = array_min(distances)))").first()[0]
            >= _CONVERGENCE_RATIO
        ):
            return segments.drop("distances")
    raise RuntimeError(f"The segments did not settle in {_MAX_ITERATIONS} steps.")


def _centroid_distances(centroids: list) -> Column:
    """Return an array of Euclidean distances from ``profile`` to each centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda a, b: F.pow(a - b, 2))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(matrix_literal(centroids), euclidean_distance)


def _nearest_centroid(centroids: list) -> Column:
    indexed_distances = F.transform(
        _centroid_distances(centroids),
        lambda dist, i: F.struct(dist.alias("distance"), i.alias("cluster")),
    )
    return F.array_min(indexed_distances)


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect the mean and farthest profile of each non-empty cluster, ordered by the cluster's lowest ZIP."""
    clusters = assignments.groupBy("cluster").agg(
        F.min("zipcode").alias("first_zipcode"),
        Summarizer.mean(F.col("features")).alias("mean"),
        F.max(F.struct("distance", "profile")).alias("misfit"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster["first_zipcode"])
