"""Queries on cases, files and labels, and audits of the joins that link them to samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countscape.operators import clinical, clinical_reports, expression, metadata
from countscape.operators.join_audit import audit_sample_attrition, audit_gold_joins
from countscape.operators.sampling import stratified_sample
from countscape.plans.restore import restore_lake
from countscape.sources.snapshot import Snapshot


def samples_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct cases per project in the clinical catalog table, largest first."""
    table = restore_lake(Snapshot(spark, data_dir), "clinical").table(
        "bronze", "clinical"
    )
    return clinical_reports.project_sizes(spark.table(table.catalog_name))


def file_case_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct file-to-case links from the nested metadata."""
    return clinical.case_links(Snapshot(spark, data_dir).file_metadata)


def study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 36 study columns and deduplicate the clinical records."""
    return clinical.study_records(Snapshot(spark, data_dir).clinical)


def explode_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, platform and size of each raw read file listed in the metadata."""
    return metadata.input_files(Snapshot(spark, data_dir).file_metadata).drop("file_id")


def input_volume_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw read file sizes by project, format and sequencing platform."""
    snapshot = Snapshot(spark, data_dir)
    return metadata.summarize_input_volume(
        snapshot.file_metadata, clinical.sample_projects(snapshot.sample_sheet)
    )


def clinical_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values across the clinical rows of each case."""
    return clinical_reports.find_conflicts(Snapshot(spark, data_dir).clinical)


def clinical_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of cases with a known value, per project and clinical column."""
    return clinical_reports.compute_completeness(Snapshot(spark, data_dir).clinical)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold rows and distinct samples for each value of each label."""
    snapshot = Snapshot(spark, data_dir)
    clinical_meta = clinical.build_clinical_meta(
        snapshot.clinical, snapshot.file_metadata, snapshot.sample_sheet
    )
    gold = clinical.build_gold_rows(
        expression.get_counted_ids(snapshot.gene_counts), clinical_meta
    )
    return clinical_reports.label_counts(gold)


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out for the three joins that build the gold table."""
    snapshot = Snapshot(spark, data_dir)
    return audit_gold_joins(
        snapshot.gene_counts,
        snapshot.clinical,
        snapshot.file_metadata,
        snapshot.sample_sheet,
    )


def gold_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sample with counts reaches the gold table, or why it is dropped."""
    snapshot = Snapshot(spark, data_dir)
    return audit_sample_attrition(
        snapshot.gene_counts,
        snapshot.clinical,
        snapshot.file_metadata,
        snapshot.sample_sheet,
    )


def stratified_browser_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted 10% sample, stratified by project."""
    snapshot = Snapshot(spark, data_dir)
    projects = clinical.sample_projects(snapshot.sample_sheet)
    return stratified_sample(snapshot.gene_counts, projects, seed=seed)
