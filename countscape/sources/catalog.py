"""Register Parquet data in the Spark catalog so that it can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import AtomicType, StructType

from countscape.functions.names import quoted


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create the database if it does not exist."""
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a plain database name")
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{escaped_path}'")


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or replace an external table over the Parquet data at `path`."""
    _unregister(spark, name)
    spark.catalog.createTable(name, path, "parquet", schema, recursiveFileLookup="true")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view defined by `query`."""
    _unregister(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {query}")


def analyze(spark: SparkSession, name: str) -> None:
    """Compute statistics for join planning. Views are skipped because they cannot store any."""
    if spark.catalog.getTable(name).tableType != "VIEW":
        schema = spark.table(name).schema
        atomic_columns = [
            quoted(field.name)
            for field in schema
            if isinstance(field.dataType, AtomicType)
        ]
        spark.sql(
            f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(atomic_columns)}"
        )


def _unregister(spark: SparkSession, name: str) -> None:
    """Drop a view or external table if it exists. Raise on managed tables to avoid data loss."""
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(f"replacing {name} would delete its managed data")
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
