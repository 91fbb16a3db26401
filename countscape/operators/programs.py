"""Additive gene programs: non-negative matrix factorization (NMF) of the samples-by-genes matrix.

Only the programs, a few values per gene, are held on the driver. In each pass, tasks fit their own
samples' weights and sum the two small matrix products needed to update the programs. Both steps use
the coordinate descent of Cichocki and Phan (2009). The programs are initialized from a bounded
sample, so few passes over the whole cohort are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from countscape.functions.vectors import to_list_array, to_matrix
from countscape.operators.points import Points

N_INIT_SAMPLES = 1024
N_INIT_STEPS = 200
N_SWEEPS = 100

# Lower bound on weights during fitting, since an all-zero program could never recover.
_EPSILON = 1e-12


@dataclass(frozen=True)
class ProgramSettings:
    """NMF settings. Fitting stops when the relative drop in squared error is below `tolerance`."""

    n_programs: int = 10
    tolerance: float = 2e-3
    seed: int = 0


@dataclass(frozen=True)
class Programs:
    """A fitted NMF model.

    `genes` has one row per program, each summing to 1. `squared_error` is the reconstruction error
    summed over all expression levels.
    """

    genes: np.ndarray
    squared_error: float

    def sample_weights(self, spark: SparkSession) -> Column:
        """Return an array column of the program weights fitted to each row's `features`."""
        broadcast_programs = spark.sparkContext.broadcast(self.genes)

        @arrow_udf("array<double>")
        def compute_weights(features: pa.Array) -> pa.Array:
            return to_list_array(
                _solve_weights(to_matrix(features), broadcast_programs.value).T.round(6)
            )

        return compute_weights("features")


def fit_programs(
    points: Points, settings: ProgramSettings = ProgramSettings()
) -> Programs:
    """Fit the programs whose non-negative combinations best reconstruct the points' features."""
    if settings.n_programs < 1 or settings.tolerance <= 0:
        raise ValueError("n_programs and tolerance must be positive")
    if points.count == 0:
        return Programs(np.zeros((settings.n_programs, 0)), 0.0)
    programs = _initialize_programs(
        points.sample(N_INIT_SAMPLES, settings.seed), settings
    )
    previous_error = np.inf
    while True:
        error, sum_of_squares, gram, products = _compute_pass_statistics(
            points, programs
        )
        if previous_error - error <= settings.tolerance * (
            error + 1e-4 * sum_of_squares
        ):
            return Programs(programs, error)
        programs = _normalize_rows(
            _coordinate_descent(programs, gram, products, N_SWEEPS)
        )
        previous_error = error


def _initialize_programs(sample: np.ndarray, settings: ProgramSettings) -> np.ndarray:
    rng = np.random.default_rng(settings.seed)
    weights, programs = (
        rng.random((settings.n_programs, size)) for size in sample.shape
    )
    weights *= 4 * sample.mean() / settings.n_programs
    for _ in range(N_INIT_STEPS):
        programs = _coordinate_descent(
            programs, weights @ weights.T, weights @ sample, 4
        )
        weights = _coordinate_descent(
            weights, programs @ programs.T, programs @ sample.T, 4
        )
    return _normalize_rows(programs)


def _compute_pass_statistics(
    points: Points, programs: np.ndarray
) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Return the squared error, data sum of squares, `weights @ weights.T` and `weights @ data`."""
    broadcast_programs = points.spark.sparkContext.broadcast(programs)
    n_programs = len(programs)

    def compute_batch_stats(rows: np.ndarray) -> np.ndarray:
        weights = _solve_weights(rows, broadcast_programs.value)
        sums_of_squares = [
            np.square(rows - weights.T @ broadcast_programs.value).sum(),
            np.vdot(rows, rows),
        ]
        return np.concatenate(
            [sums_of_squares, (weights @ weights.T).ravel(), (weights @ rows).ravel()]
        )

    sums_of_squares, gram, products = np.split(
        points.total(compute_batch_stats), [2, 2 + n_programs**2]
    )
    broadcast_programs.destroy()
    return (
        *sums_of_squares.tolist(),
        gram.reshape(n_programs, -1),
        products.reshape(n_programs, -1),
    )


def _solve_weights(rows: np.ndarray, programs: np.ndarray) -> np.ndarray:
    """Solve for one column of non-negative weights per row, starting from the unconstrained fit."""
    gram = programs @ programs.T
    products = programs @ rows.T
    unconstrained = np.linalg.pinv(gram, rtol=1e-9, hermitian=True) @ products
    return _coordinate_descent(np.maximum(unconstrained, 0), gram, products, N_SWEEPS)


def _coordinate_descent(
    factor: np.ndarray, gram: np.ndarray, products: np.ndarray, n_sweeps: int
) -> np.ndarray:
    """Update each factor row in turn to its optimal non-negative value, holding the rest fixed."""
    factor = factor.copy()
    for _ in range(n_sweeps):
        for row, gram_row in enumerate(gram):
            step = (products[row] - gram_row @ factor) / gram_row[row]
            factor[row] = np.maximum(factor[row] + step, _EPSILON)
    return factor


def _normalize_rows(programs: np.ndarray) -> np.ndarray:
    """Scale rows to sum to 1. Rounding removes floating-point noise from task summation order."""
    rounded = (programs / programs.max(axis=1, keepdims=True)).round(6)
    return rounded / rounded.sum(axis=1, keepdims=True)
