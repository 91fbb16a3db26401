"""Voronoi partitioning of the sample space into cells of similar samples.

Cells are defined on *sketches*: a vector's projection onto the principal axes of a bounded sample,
plus its residual norm. The distance between two sketches is a lower bound on the distance between
their vectors, so distant candidates can be pruned at a cost independent of the number of genes.
A cell holds the points nearest to its pivot, as in Lu et al., "Efficient Processing of k Nearest
Neighbor Joins using MapReduce" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode_outer

from countscape.functions.vectors import (
    iter_chunks,
    squared_distances,
    to_list_array,
    to_matrix,
)
from countscape.operators.points import Points
from countscape.session import get_task_slots

SKETCH_DIMENSIONS = 64
PCA_SAMPLE_ROWS = 384
SAMPLE_PER_CELL = 8
MAX_SAMPLE_ROWS = 4096

# The margin matrix is quadratic in the number of cells, so it is skipped above this limit.
MAX_CELLS_WITH_MARGINS = 1024

# Tolerance that keeps floating-point error from invalidating a bound.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Cells:
    """The cell geometry that tasks need. Every field is bounded in size.

    `margins[a, b]` is the minimum distance from a point in cell a to the hyperplane bisecting the
    pivots of a and b; it is infinite for an empty cell. Similar cells have adjacent ids.
    """

    sample: np.ndarray
    center: np.ndarray | None
    axes: np.ndarray | None
    pivots: np.ndarray | None = None
    sizes: np.ndarray | None = None
    margins: np.ndarray | None = None

    @classmethod
    def fit(cls, points: Points, n_cells: int, seed: int) -> Cells:
        """Fit axes and pivots on a sample, then compute cell sizes and margins over all points."""
        n_training = min(points.count, n_cells * SAMPLE_PER_CELL)
        sample = points.sample(min(n_training, MAX_SAMPLE_ROWS), seed)
        center = sample.mean(axis=0)
        cells = cls(sample, center, _principal_axes(sample[:PCA_SAMPLE_ROWS] - center))
        if len(sample) == n_training:
            training = cells.sketch(sample)
        else:
            training = sketch_points(points, cells).sample(n_training, seed)
        return _compute_cell_stats(
            points, replace(cells, pivots=_bisecting_kmeans(training, n_cells))
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each cell when points are sorted by cell."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def row_size(self) -> int:
        """The number of values a task holds per vector: its dimension or, if larger, n pivots."""
        return max(len(self.pivots), 0 if self.center is None else len(self.center))

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        if self.axes is None:
            return vectors
        centered = vectors - self.center
        projected = centered @ self.axes
        sq_residuals = np.einsum("ij,ij->i", centered, centered) - np.einsum(
            "ij,ij->i", projected, projected
        )
        return np.column_stack([projected, np.sqrt(np.maximum(sq_residuals, 0.0))])

    def pivot_squares(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector's sketch to each pivot."""
        return squared_distances(self.sketch(vectors), self.pivots)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        return _stable_argmin(self.pivot_squares(vectors))

    def clearances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell id and its distances to that cell's bisecting hyperplanes."""
        sq_dists = self.pivot_squares(vectors)
        cell_ids = _stable_argmin(sq_dists)
        pivot_dists = (
            np.sqrt(squared_distances(self.pivots[cell_ids], self.pivots)) + 1e-3
        )
        return cell_ids, (
            sq_dists - sq_dists[np.arange(len(cell_ids)), cell_ids, None]
        ) / (2 * pivot_dists)

    def lower_bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each vector to any point in each cell."""
        cell_ids, plane_dists = self.clearances(vectors)
        return (
            plane_dists
            + (0.0 if self.margins is None else self.margins.T[cell_ids])
            - TOLERANCE
        )


def _principal_axes(rows: np.ndarray) -> np.ndarray:
    """Return the top principal axes of a short, wide, centered matrix as orthonormal columns."""
    eigenvectors = np.linalg.eigh(rows @ rows.T).eigenvectors[:, ::-1][
        :, :SKETCH_DIMENSIONS
    ]
    return np.linalg.qr(rows.T @ eigenvectors).Q


def _stable_argmin(sq_dists: np.ndarray) -> np.ndarray:
    """Return the row-wise argmin, breaking ties within floating-point error by lowest index."""
    return np.argmax(sq_dists <= sq_dists.min(axis=1, keepdims=True) + 1e-9, axis=1)


def _bisecting_kmeans(sketches: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return centroids of up to `n_clusters` similarly sized clusters, using bisecting k-means."""
    centroids, stack = [], [(sketches, n_clusters)]
    while stack:
        cluster, n_clusters = stack.pop()
        centered = cluster - cluster.mean(axis=0)
        if n_clusters == 1 or np.abs(centered).max() < TOLERANCE:
            centroids.append(cluster.mean(axis=0))
            continue
        is_right = (
            centered @ np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1] > 0
        )
        for _ in range(4):
            left_mean = centered[~is_right].mean(axis=0)
            right_mean = centered[is_right].mean(axis=0)
            is_right = (centered - (left_mean + right_mean) / 2) @ (
                right_mean - left_mean
            ) > 0
        n_right = min(max(1, round(n_clusters * is_right.mean())), n_clusters - 1)
        stack += [
            (cluster[is_right], n_right),
            (cluster[~is_right], n_clusters - n_right),
        ]
    return np.array(centroids)


def sketch_points(points: Points, cells: Cells) -> Points:
    """Replace each point's features with its sketch."""
    broadcast = points.spark.sparkContext.broadcast(vars(cells) | {"sample": None})

    @arrow_udf("array<double>")
    def sketch(features: pa.Array) -> pa.Array:
        cells = Cells(**broadcast.value)
        chunks = iter_chunks([features], len(cells.center))
        return to_list_array(
            np.vstack([cells.sketch(to_matrix(chunk)) for chunk in chunks])
        )

    sketches = points.frame.select("id", sketch("features").alias("features"))
    return Points(sketches, points.count, cells.axes.shape[1] + 1)


def _compute_cell_stats(points: Points, cells: Cells) -> Cells:
    """Compute the size and margins of every cell in a single pass over the points."""
    n_cells = len(cells.pivots)
    n_margins = n_cells if n_cells <= MAX_CELLS_WITH_MARGINS else 0
    broadcast = points.spark.sparkContext.broadcast(vars(cells) | {"sample": None})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(n_cells, np.int64)
        margins = np.full((n_cells, n_margins), np.inf)
        cells = Cells(**broadcast.value)
        for batch in iter_chunks(batches, cells.row_size):
            cell_ids, plane_dists = cells.clearances(to_matrix(batch["features"]))
            sizes += np.bincount(cell_ids, minlength=n_cells)
            np.minimum.at(margins, cell_ids, plane_dists[:, :n_margins])
        nonempty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cell": nonempty,
                "size": sizes[nonempty],
                "row": to_list_array(margins[nonempty]),
            }
        )

    # Each task emits stats for every pair of cells, so task count must not grow with the cohort.
    cell_stats = (
        points.frame.select("features")
        .coalesce(get_task_slots(points.spark))
        .mapInArrow(aggregate_partition, "cell bigint, size bigint, row array<double>")
        .select("cell", "size", posexplode_outer("row").alias("other", "margin"))
        .groupBy("cell", "other")
        .agg(F.sum("size").alias("size"), F.min("margin").alias("margin"))
        .toArrow()
    )
    cell, other_cell, size, margin = (
        column.to_numpy() for column in cell_stats.columns
    )
    sizes, margins = np.zeros(n_cells, np.int64), None
    sizes[cell] = size
    if n_margins:
        margins = np.full((n_cells, n_cells), np.inf)
        margins[cell, other_cell] = margin
    return replace(cells, sizes=sizes, margins=margins)
