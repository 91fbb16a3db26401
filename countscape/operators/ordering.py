"""Row numbers and exact quantiles for groups of any size.

A window function or `median` aggregate processes each group in a single task. This module
range-partitions the rows instead, so a large group spans many tasks and only one subtotal per
partition is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from countscape.session import checkpoint


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 0-based `position` and `group_size`. Null keys form their own group."""
    return _with_running_totals(df, order_by, within, lit(1)).withColumnsRenamed(
        {"_before": "position", "_total": "group_size"}
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles of `value_col` per group, one named column each, ignoring nulls.

    Quantile p lies at position p * (n - 1) among the n sorted values, linearly interpolated.
    """
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*within, value_col)
        .agg(count("*").alias("_n"))
    )
    start = col("_before")
    end = col("_before") + col("_n")

    def get_value_at(position: Column) -> Column:
        return F.max(
            when((start <= position) & (position < end), col(value_col).cast("double"))
        )

    def interpolate_quantile(p: float) -> Column:
        position = (col("_total") - 1) * p
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        _with_running_totals(value_counts_df, [value_col], within, col("_n"))
        .groupBy(*within)
        .agg(*(interpolate_quantile(p).alias(name) for name, p in quantiles.items()))
    )


def _with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add per-group sums of `weight` over the preceding rows (`_before`) and all rows (`_total`)."""
    partitioned_df = checkpoint(
        df.withColumn("_group", struct(lit(0).alias("_all"), *within))
        .repartitionByRange(*within, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_group",
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("_total"),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumn(
            "_before", col("_offset") + F.sum(weight).over(running_window) - weight
        )
        .drop("_group", "_range", "_offset")
    )
