"""Export count matrices as TSV for external tools, partitioned by project.

A matrix has tens of thousands of columns, far more than a Spark plan handles well, so each row is
serialized into a single string column whose name is the header line. Tabs, line breaks and percent
signs in an id or gene name are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    replace,
    split,
    substring,
    url_decode,
    url_encode,
)

_ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D", "\x1f": "%1F"}

# The field separator never occurs in a line, so the CSV writer outputs lines unchanged.
_RAW_LINE_CSV_OPTIONS = {
    "sep": "\x1f",
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_matrix_files(matrix_df: DataFrame, genes: Sequence[str], folder: str) -> None:
    """Write (project_id, id, counts_arr) rows to a new folder, with a header in every file.

    Small projects are written to one file; large projects are split by size.
    """
    escapes = str.maketrans(_ESCAPES)
    header = "\t".join(["id", *(gene.translate(escapes) for gene in genes)])
    line = concat_ws(
        "\t", _escape_text(col("id")), col("counts_arr").cast("array<string>")
    )
    (
        matrix_df.select(_build_folder_name(col("project_id")).alias("project"), line)
        .hint("rebalance", "project")
        .toDF("project", header)
        .write.partitionBy("project")
        .options(**_RAW_LINE_CSV_OPTIONS)
        .csv(folder)
    )


def read_matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back as (project_id, id, counts_arr) rows."""
    lines_df = (
        spark.read.schema("line string, project string")
        .options(**_RAW_LINE_CSV_OPTIONS)
        .csv(folder)
    )
    fields = split("line", "\t", 2)
    return lines_df.select(
        url_decode(regexp_replace("project", r"-[0-9a-f]+\z", "")).alias("project_id"),
        url_decode(replace(fields[0], lit("+"), lit("%2B"))).alias("id"),
        split(fields[1], "\t").cast("array<bigint>").alias("counts_arr"),
    )


def _escape_text(text: Column) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        _ESCAPES.items(),
        text,
    )


def _build_folder_name(project: Column) -> Column:
    """URL-encode the project and add a short hash to avoid collisions on case-insensitive stores."""
    return concat(url_encode(project), lit("-"), substring(md5(project), 1, 8))
