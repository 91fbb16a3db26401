"""Column expressions over per-sample arrays. Each runs in time linear in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    lit,
    nvl,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from countscape.functions.statistics import z_score


def array_sum(values: Column) -> Column:
    """Sum an integer array, ignoring nulls; return null if it has no non-null elements."""
    return aggregate(
        values,
        lit(None).cast("bigint"),
        lambda acc, value: coalesce(acc + value, acc, value),
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def array_z_scores(values: Column) -> Column:
    """Return each integer's z-score relative to the non-null elements, or null if undefined."""

    def standardize(count: Column, mean: Column) -> Column:
        sum_of_squares = aggregate(
            values,
            lit(0.0),
            lambda acc, value: coalesce(acc + (value - mean) ** 2, acc),
        )
        return _evaluate_once(
            sqrt(try_divide(sum_of_squares, count - 1)),
            lambda stddev: transform(
                values, lambda value: z_score(value, mean, stddev)
            ),
        )

    def compute_z_scores(count: Column) -> Column:
        return _evaluate_once(
            try_divide(array_sum(values), count), lambda mean: standardize(count, mean)
        )

    return _evaluate_once(F.size(array_compact(values)), compute_z_scores)


def sum_counts_by_gene(gene_counts: Column) -> Column:
    """Sum counts per gene in a sorted, non-empty array of (gene_id, counts) structs."""
    size = F.size(gene_counts)

    def is_gene_boundary(index: Column) -> Column:
        return ~get(gene_counts, index)["gene_id"].eqNullSafe(
            get(gene_counts, index - 1)["gene_id"]
        )

    def sum_group(start: Column, end: Column) -> Column:
        total = array_sum(
            transform(sequence(start, end - 1), lambda i: gene_counts[i]["counts"])
        )
        return struct(
            gene_counts[start]["gene_id"].alias("gene_id"), total.alias("counts")
        )

    def sum_groups(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: sum_group(nvl(get(ends, i - 1), lit(0)), end)
        )

    has_duplicates = F.size(array_distinct(gene_counts["gene_id"])) < size
    ends = F.filter(sequence(lit(1), size), is_gene_boundary)
    return when(has_duplicates, _evaluate_once(ends, sum_groups)).otherwise(gene_counts)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; in a lambda, Spark does so per element."""
    return transform(array(value), func)[0]
