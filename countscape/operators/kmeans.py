"""K-means clustering of samples using Spark ML."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from countscape.functions.vectors import (
    MAX_STRIP_ELEMENTS,
    iter_chunks,
    squared_distances,
    to_matrix,
)
from countscape.operators.joins import join_lookup
from countscape.operators.points import Points
from countscape.operators.space_index import balanced_block_rows
from countscape.session import checkpoint

# Points within this distance are treated as identical, to allow for floating-point error.
SAME_POINT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments and centroids.

    `members` has columns id, cluster (the smallest id in the cluster), cluster_no and distance
    (to the centroid). `means` holds the centroids, indexed by `cluster_no`.
    """

    members: DataFrame
    means: np.ndarray


def fit_kmeans(points: Points, k: int = 16, seed: int = 0) -> Clustering:
    """Fit k non-empty clusters, or fewer if there are fewer than k distinct points."""
    can_split = points.count > 1 and k > 1
    centers = _fit_centers(points, k, seed) if can_split else points.sample(1, seed)
    while True:
        centers, means = _nonempty_centers_and_means(points, centers)
        members = checkpoint(
            points.frame.select(
                "id", _assign_clusters(points, centers, means).alias("found")
            ).select("id", "found.*")
        )
        if len(centers) == k:
            break
        # Spark ML can leave a cluster empty. Reseed it with the point farthest from its centroid.
        farthest = members.filter(col("distance") > SAME_POINT_TOLERANCE).orderBy(
            desc("distance"), "id"
        )
        new_center = (
            points.frame.join(farthest.limit(1), "id")
            .select("features", "cluster_no")
            .first()
        )
        if new_center is None:
            break
        centers = np.vstack([means, new_center.features])

    cluster_names = members.groupBy("cluster_no").agg(F.min("id").alias("cluster"))
    named_members = join_lookup(members, cluster_names, "cluster_no")
    return Clustering(
        named_members.select("id", "cluster", "cluster_no", "distance"), means
    )


def _fit_centers(points: Points, k: int, seed: int) -> np.ndarray:
    # Spark ML's sampling depends on partitioning and row order, so fix both for reproducibility.
    n_partitions = math.ceil(points.count / balanced_block_rows(points.count))
    vectors = (
        points.frame.repartition(n_partitions, "id")
        .sortWithinPartitions("id")
        .select(array_to_vector("features").alias("features"))
    )
    return np.array(
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-2).fit(vectors).clusterCenters()
    )


def _nonempty_centers_and_means(
    points: Points, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centers of non-empty clusters and the mean of the points assigned to each."""

    def compute_sums_and_sizes(rows: np.ndarray) -> np.ndarray:
        nearest = squared_distances(rows, centers).argmin(axis=1)
        membership = np.equal.outer(np.arange(len(centers)), nearest).astype(float)
        return np.column_stack([membership @ rows, membership.sum(axis=1)]).ravel()

    totals = points.total(compute_sums_and_sizes).reshape(
        len(centers), points.width + 1
    )
    is_nonempty = totals[:, -1] > 0
    return centers[is_nonempty], totals[is_nonempty, :-1] / totals[is_nonempty, -1:]


def _assign_clusters(points: Points, centers: np.ndarray, means: np.ndarray) -> Column:
    broadcast_model = points.spark.sparkContext.broadcast((centers, means))

    @arrow_udf("cluster_no bigint, distance double")
    def assign(features: pa.Array) -> pa.Array:
        (centers, means), assignments = broadcast_model.value, []
        for rows in iter_chunks(
            [to_matrix(features)], means.shape[1], MAX_STRIP_ELEMENTS
        ):
            nearest = squared_distances(rows, centers).argmin(axis=1)
            columns = [nearest, np.linalg.norm(rows - means[nearest], axis=1)]
            assignments.append(
                pa.StructArray.from_arrays(columns, ["cluster_no", "distance"])
            )
        return pa.concat_arrays(assignments)

    return assign("features")
