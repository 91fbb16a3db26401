"""Table sizes and column statistics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from countscape.functions.names import quoted


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, column count and row count of each table."""
    sizes = [
        df.agg(
            lit(name).alias("name"),
            lit(len(df.columns)).alias("n_columns"),
            count("*").alias("n_rows"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, sizes)


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: row count, null count, min, max and distinct count.

    All columns are profiled in one scan. Only the distinct count is approximate, to about 2%.
    """
    column_stats = array(*(_describe_column(field) for field in df.schema))
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def compute_control_totals(counts: DataFrame) -> DataFrame:
    """Return one row of control totals over long-format counts, for reconciling two copies."""
    return counts.agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count_if(isnull("counts")).alias("n_null_counts"),
        F.sum("counts").alias("total_counts"),
    )


def _describe_column(field: StructField) -> Column:
    column = col(quoted(field.name))
    # Hash the values first, because the HLL sketch ignores empty strings and supports few types.
    sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)))
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("n_rows"),
        (count("*") - count(column)).alias("n_nulls"),
        _as_text(F.min(column), field).alias("min_value"),
        _as_text(F.max(column), field).alias("max_value"),
        hll_sketch_estimate(sketch).alias("n_distinct"),
    )


def _as_text(value: Column, field: StructField) -> Column:
    text = value.cast("string")
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        with_decimal_point = when(text.contains("."), text).otherwise(
            concat(text, lit("."))
        )
        return rpad(with_decimal_point, len("2024-01-31 09:05:00.000000"), "0")
    return text
