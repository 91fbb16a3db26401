"""Publishes the samples-by-genes matrix, as tables and as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, size

from countscape.functions.arrays import array_sum
from countscape.operators.matrix import CountMatrix
from countscape.plans.lake import Lake
from countscape.sources.matrix_files import read_matrix_files, write_matrix_files
from countscape.sources.tables import Table


def publish_matrix(lake: Lake, matrix: CountMatrix) -> Table:
    """Write gold/matrix, along with gold/matrix-genes, which maps array positions to genes."""
    lake.publish("gold", "matrix-genes", matrix.gene_table().coalesce(1))
    return lake.publish("gold", "matrix", matrix.dense_rows())


def export_by_project(lake: Lake, matrix: CountMatrix, projects: DataFrame) -> str:
    """Export counts as text files for samples that have a project; return the export folder.

    The new export replaces the previous one only after it is fully written.
    """
    exports = lake.table("exports", "matrix")
    base_version = exports.latest()
    folder = exports.new_data_folder()
    counts = matrix.join(projects).dense_counts()
    write_matrix_files(counts, matrix.genes, folder)
    exports.commit(exports.describe(folder, counts.schema), "export", base_version)
    return folder


def get_latest_export_path(lake: Lake) -> str:
    """Return the folder of the latest complete export."""
    return lake.table("exports", "matrix").version().paths[0]


def summarize_export(lake: Lake) -> DataFrame:
    """Count the samples, genes, zeros and reads in the exported files, per project."""
    counts = col("counts_arr")
    return (
        read_matrix_files(lake.spark, get_latest_export_path(lake))
        .groupBy("project_id")
        .agg(
            count("*").alias("n_ids"),
            F.max(size(counts)).alias("n_genes"),
            F.sum(size(counts) - size(array_remove(counts, 0))).alias("n_zeros"),
            F.sum(array_sum(counts)).alias("total_counts"),
        )
    )
