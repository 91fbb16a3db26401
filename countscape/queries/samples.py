"""Per-sample count queries: standardization, spot checks, quality control and normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countscape.operators import clinical, expression, normalization
from countscape.operators import sample_quality as quality
from countscape.operators.duplicates import duplicate_groups, duplicate_pairs
from countscape.operators.matrix import CountMatrix, build_feature_rows
from countscape.plans import matrices
from countscape.plans.lake import Lake
from countscape.sources.snapshot import Snapshot


def preview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10-row preview of the long-format count table."""
    return expression.preview(Snapshot(spark, data_dir).gene_counts)


def zscore_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every count row with its within-sample z-score."""
    return expression.standardize_rows(Snapshot(spark, data_dir).gene_counts)


def array_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's raw and standardized counts at indices 0, 10, 20 and 30."""
    return expression.probe_arrays(
        expression.pack_samples(Snapshot(spark, data_dir).gene_counts)
    )


def array_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's number of genes, maximum count and maximum standardized count."""
    return expression.summarize_samples(Snapshot(spark, data_dir).gene_counts)


def top_genes_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's top 10 genes by count and their share of its reads."""
    return expression.get_top_genes(Snapshot(spark, data_dir).gene_counts)


def sample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sequencing depth, detected genes and unusable rows per sample."""
    return quality.summarize_depth(Snapshot(spark, data_dir).gene_counts)


def replicate_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each sequencing run with the other runs of the same sample."""
    return quality.compute_run_concordance(Snapshot(spark, data_dir).gene_counts)


def matrix_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the samples' distinct gene sets. Count arrays align only if all samples share one."""
    return quality.compare_gene_sets(Snapshot(spark, data_dir).gene_counts)


def near_duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate sample pairs that likely come from the same biological material."""
    return duplicate_pairs(
        CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    )


def duplicate_sample_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate samples and flag the one to keep in each group."""
    return duplicate_groups(
        CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    )


def outlier_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag samples that are unusually far from their project's mean profile."""
    snapshot = Snapshot(spark, data_dir)
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    return quality.find_project_outliers(
        matrix, clinical.sample_projects(snapshot.sample_sheet)
    )


def sample_size_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's size factor (sequencing depth relative to the cohort)."""
    return normalization.compute_size_factors(Snapshot(spark, data_dir).gene_counts)


def quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-normalize each sample's counts to the cohort's mean distribution."""
    matrix = CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    return normalization.quantile_normalized(matrix)


def dense_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples-by-genes matrix and write its gene list to gold/matrix-genes."""
    matrix = CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    return matrices.publish_matrix(Lake.scratch(spark), matrix).read()


def feature_label_table(
    spark: SparkSession, data_dir: str, label: str = "project_id"
) -> DataFrame:
    """Return each gold sample's feature vector, label and matrix row index."""
    snapshot = Snapshot(spark, data_dir)
    labels = clinical.sample_labels(
        snapshot.clinical, snapshot.file_metadata, snapshot.sample_sheet, [label]
    )
    points = CountMatrix.from_counts(snapshot.gene_counts).points()
    return build_feature_rows(points.frame, labels.toDF("id", "label"))


def export_matrix_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each project's count matrix as text and return totals from the exported files."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.scratch(spark)
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    matrices.export_by_project(
        lake, matrix, clinical.sample_projects(snapshot.sample_sheet)
    )
    return matrices.summarize_export(lake)
