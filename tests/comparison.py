"""Assertion helpers that compare query results with DuckDB SQL or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over a snapshot's tables."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_rows_equal(result, table_to_rows(expected))


def assert_rows_equal(
    result: DataFrame, expected: Iterable[Iterable], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order; floats may differ by `tolerance` or rounding error."""
    actual_rows = sorted(table_to_rows(result.toArrow()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not _has_floats(value)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _has_floats(value: object) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_has_floats, value))
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=tolerance)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    return False
