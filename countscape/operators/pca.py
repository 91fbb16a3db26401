"""Distributed PCA that avoids materializing a genes-by-genes covariance matrix for wide data.

Each pass multiplies the covariance by a block of directions that fits a fixed memory budget. With
up to 2,048 genes that block is the full identity matrix, and one pass is exact. With more genes,
the next block is the residuals of the current leading directions (block Davidson), repeated until
they converge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, posexplode_outer, try_divide

from countscape.functions.vectors import MAX_CHUNK_ELEMENTS
from countscape.operators.points import Points, affine_map
from countscape.session import create_local_dataframe

MAX_PASSES = 100
RESIDUAL_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Components:
    """A fitted PCA model.

    `axes` has one unit vector per column, in descending order of variance. Each is signed so that
    its largest-magnitude loading is positive.
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def scores(self, spark: SparkSession) -> Column:
        """Return an array column of the centered `features` projected onto each axis."""
        return affine_map(spark, self.axes, -self.mean @ self.axes)

    def score_rows(self, points: Points) -> DataFrame:
        """Return one score row per point and component, with components numbered from 1."""
        scores_df = points.frame.select("id", self.scores(points.spark).alias("scores"))
        return (
            scores_df.select("id", posexplode_outer("scores").alias("axis", "score"))
            .filter(col("axis").isNotNull())
            .select("id", (col("axis") + 1).alias("component"), "score")
        )

    def plane(self, points: Points) -> DataFrame:
        """Project the points onto the first two axes as (id, x, y), using 0 for a missing axis."""
        scores_df = points.frame.select("id", self.scores(points.spark).alias("scores"))
        x, y = (coalesce(get("scores", axis), lit(0.0)) for axis in (0, 1))
        return scores_df.select("id", x.alias("x"), y.alias("y"))

    def loading_rows(self, spark: SparkSession, genes: list[str]) -> DataFrame:
        """Return one loading row per component and gene, with the component's explained variance."""
        variances = np.repeat(self.variances, len(genes))
        return create_local_dataframe(
            spark,
            "component int, gene_id string, loading double, variance double",
            np.repeat(np.arange(len(self.variances)) + 1, len(genes)),
            genes * len(self.variances),
            self.axes.T.ravel(),
            variances,
        ).withColumn(
            "explained_share", try_divide("variance", lit(self.total_variance))
        )


def principal_components(
    points: Points,
    n_components: int = 10,
    seed: int = 0,
    block_cells: int = MAX_CHUNK_ELEMENTS,
    tolerance: float = RESIDUAL_TOLERANCE,
) -> Components:
    """Compute the top `n_components` principal components, omitting any with zero variance.

    `tolerance` bounds each component's residual, relative to its variance.
    """
    width = points.width
    if points.count < 2:
        return Components(np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0)

    block_size = min(width, max(2 * n_components, block_cells // width))
    if block_size == width:
        basis = np.eye(width)
    else:
        basis = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(width, block_size))
        ).Q
    mean, total_variance, cov_products = _multiply_covariance(
        points, None if block_size == width else basis
    )
    noise_floor = 1e-12 * (total_variance + mean @ mean)

    for _ in range(MAX_PASSES):
        variances, rotation = np.linalg.eigh(basis.T @ cov_products)
        top_indices = np.argsort(-variances)[: 2 * block_size]
        variances = variances[top_indices]
        rotation = rotation[:, top_indices]
        basis = basis @ rotation
        cov_products = cov_products @ rotation
        residuals = cov_products - basis * variances
        converged = (
            np.linalg.norm(residuals, axis=0) <= tolerance * variances + noise_floor
        )
        if converged[:n_components].all():
            n_nonzero = np.count_nonzero(variances[:n_components] > noise_floor)
            axes = basis[:, :n_nonzero]
            signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_nonzero)])
            return Components(mean, axes * signs, variances[:n_nonzero], total_variance)
        new_directions = np.linalg.qr(np.hstack([basis, residuals[:, :block_size]])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_directions])
        cov_products = np.hstack(
            [cov_products, _multiply_covariance(points, new_directions)[2]]
        )
    raise ArithmeticError(
        f"the principal components did not settle in {MAX_PASSES} passes"
    )


def _multiply_covariance(
    points: Points, directions: np.ndarray | None
) -> tuple[np.ndarray, float, np.ndarray]:
    """Compute the mean, total variance and `covariance @ directions` in a single pass.

    If `directions` is None, the last result is the full covariance matrix.
    """
    broadcast_directions = points.spark.sparkContext.broadcast(directions)

    def compute_batch_stats(rows: np.ndarray) -> np.ndarray:
        products = rows.T @ (
            rows
            if broadcast_directions.value is None
            else rows @ broadcast_directions.value
        )
        return np.concatenate(
            [[np.vdot(rows, rows)], rows.sum(axis=0), products.ravel()]
        )

    (sum_of_squares,), sums, products = np.split(
        points.total(compute_batch_stats), [1, 1 + points.width]
    )
    broadcast_directions.destroy()
    mean, dof = sums / points.count, points.count - 1
    centering = np.outer(sums, mean if directions is None else mean @ directions)
    cov_products = (products.reshape(points.width, -1) - centering) / dof
    return mean, float(sum_of_squares - sums @ mean) / dof, cov_products
