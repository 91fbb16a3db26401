"""Queries for gene-level statistics across samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countscape.operators import (
    clinical,
    expression,
    gene_pairs,
    gene_statistics,
    label_tests,
)
from countscape.operators.matrix import CountMatrix
from countscape.schemas import LABEL_COLUMNS
from countscape.sources.snapshot import Snapshot


def top_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 200 most variable genes across samples as input to dimensionality reduction."""
    matrix = CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    return gene_statistics.find_most_variable_genes(matrix)


def gene_profile_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each gene's standardized counts in gold samples by project and tumor stage."""
    snapshot = Snapshot(spark, data_dir)
    groups = clinical.sample_labels(
        snapshot.clinical,
        snapshot.file_metadata,
        snapshot.sample_sheet,
        ["project_id", "tumor_stage"],
    )
    return gene_statistics.summarize_group_profiles(
        CountMatrix.from_counts(snapshot.gene_counts), groups
    )


def project_marker_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 marker genes for each project in a one-vs-rest comparison."""
    snapshot = Snapshot(spark, data_dir)
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    return gene_statistics.find_project_markers(
        matrix, clinical.sample_projects(snapshot.sample_sheet)
    )


def paired_tumor_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paired tumor and normal samples from the same patients, per project and gene."""
    snapshot = Snapshot(spark, data_dir)
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    return gene_statistics.compare_tumor_to_normal(matrix, snapshot.sample_sheet)


def gene_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each gene's standardized count on age at diagnosis."""
    snapshot = Snapshot(spark, data_dir)
    ages = clinical.sample_ages(snapshot.clinical, snapshot.file_metadata)
    return gene_statistics.compute_age_trends(
        CountMatrix.from_counts(snapshot.gene_counts), ages
    )


def gene_label_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kruskal-Wallis test for each gene and clinical label within each project."""
    snapshot = Snapshot(spark, data_dir)
    sources = snapshot.clinical, snapshot.file_metadata, snapshot.sample_sheet
    return label_tests.kruskal_wallis(
        CountMatrix.from_counts(snapshot.gene_counts),
        clinical.sample_labels(*sources, LABEL_COLUMNS),
        [name for name in LABEL_COLUMNS if name != "project_id"],
    )


def gene_batch_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each gene's within-project batch effect, using the landing month as the batch."""
    snapshot = Snapshot(spark, data_dir)
    months = expression.get_landing_months(snapshot.gene_counts)
    batches = months.join(clinical.sample_projects(snapshot.sample_sheet), "id")
    return gene_statistics.compute_batch_effects(
        CountMatrix.from_counts(snapshot.gene_counts), batches
    )


def gene_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise gene covariances across the standardized samples."""
    return gene_pairs.compute_covariances(
        CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    )


def gene_coexpression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 coexpressed genes for each gene, ranked by correlation."""
    return gene_pairs.find_coexpressed_genes(
        CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    )


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each gene's raw counts."""
    return gene_statistics.estimate_count_quantiles(
        Snapshot(spark, data_dir).gene_counts
    )


def approx_detected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of samples in which each gene is detected, per project and overall."""
    snapshot = Snapshot(spark, data_dir)
    projects = clinical.sample_projects(snapshot.sample_sheet)
    return gene_statistics.estimate_detection_counts(snapshot.gene_counts, projects)
