"""Statistical expressions that return null instead of raising when the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    regr_slope,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    return try_divide(value - mean, stddev)


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether the column has more than one distinct value.

    Variance is unreliable here: after partial aggregates merge, a constant's is tiny rather than 0.
    """
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Aggregate: return the sample standard deviation, or null if the values are all equal."""
    return when(is_non_constant(value), stddev_samp(value))


def slope(y: Column | str, x: Column | str) -> Column:
    """Aggregate: return the least-squares slope; null if `x` is constant, else 0 if `y` is."""
    fitted_slope = when(is_non_constant(y), regr_slope(y, x)).otherwise(0.0)
    return when(is_non_constant(x), fitted_slope)


def pearson(left: Column | str, right: Column | str) -> Column:
    """Aggregate: return the correlation of two non-null columns, or null if either is constant."""
    correlation = try_divide(
        covar_pop(left, right), stddev_pop(left) * stddev_pop(right)
    )
    return when(is_non_constant(left) & is_non_constant(right), correlation)
