"""Check that every query expressible in SQL returns the same rows and types as DuckDB."""

from __future__ import annotations

import pytest

from countscape.queries import (
    cohort,
    cohort_sql,
    files,
    files_sql,
    genes,
    genes_sql,
    layers,
    layers_sql,
    neighbors,
    neighbors_sql,
    samples,
    samples_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    files.manifest_entries: files_sql.MANIFEST_ENTRIES,
    files.download_manifest_files: files_sql.DOWNLOADED_FILES,
    files.resume_download: files_sql.RESUMED_IDS,
    files.repair_landed_files: files_sql.REPAIRED_FILES,
    files.list_landed_files: files_sql.LANDED_FILE_LIST,
    files.reconcile_landing: files_sql.RECONCILED_IDS,
    files.verify_landed_files: files_sql.VERIFIED_FILES,
    files.copied_count_files: files_sql.DUPLICATE_FILES,
    layers.bronze_sample_sheet: layers_sql.SAMPLE_SHEET_ROWS,
    layers.bronze_metadata: layers_sql.METADATA_DOCUMENTS,
    layers.silver_expression: layers_sql.PACKED_SAMPLES,
    layers.silver_clinical_meta: layers_sql.CLINICAL_META,
    layers.gold_expressions_clinical: layers_sql.GOLD_ROWS,
    layers.upsert_file_metadata: layers_sql.LATEST_METADATA,
    layers.refresh_silver_expression: layers_sql.REFRESHED_SAMPLES,
    layers.version_changes: layers_sql.CHANGED_COUNTS,
    layers.table_summary: layers_sql.TABLE_SIZES,
    cohort.samples_per_project: cohort_sql.PROJECT_SIZES,
    cohort.file_case_links: cohort_sql.FILE_CASE_LINKS,
    cohort.study_records: cohort_sql.STUDY_RECORDS,
    cohort.explode_input_files: cohort_sql.INPUT_FILES,
    cohort.input_volume_by_platform: cohort_sql.INPUT_VOLUME,
    cohort.clinical_conflicts: cohort_sql.CLINICAL_CONFLICTS,
    cohort.clinical_completeness: cohort_sql.CLINICAL_COMPLETENESS,
    cohort.label_distribution: cohort_sql.LABEL_COUNTS,
    cohort.join_audit: cohort_sql.JOIN_AUDIT,
    cohort.gold_attrition: cohort_sql.GOLD_ATTRITION,
    samples.preview_counts: samples_sql.FIRST_COUNT_ROWS,
    samples.zscore_rows: samples_sql.STANDARDIZED_ROWS,
    samples.array_probe: samples_sql.ARRAY_PROBES,
    samples.array_stats: samples_sql.ARRAY_EXTREMES,
    samples.top_genes_per_sample: samples_sql.TOP_GENES,
    samples.sample_quality: samples_sql.SAMPLE_DEPTHS,
    samples.replicate_concordance: samples_sql.RUN_CONCORDANCE,
    samples.matrix_shape_audit: samples_sql.GENE_SETS,
    samples.near_duplicate_samples: samples_sql.NEAR_DUPLICATES,
    samples.duplicate_sample_groups: samples_sql.DUPLICATE_GROUPS,
    samples.outlier_samples: samples_sql.PROJECT_OUTLIERS,
    samples.sample_size_factors: samples_sql.SIZE_FACTORS,
    samples.quantile_normalize: samples_sql.QUANTILE_NORMALIZED,
    samples.dense_matrix: samples_sql.DENSE_MATRIX,
    samples.feature_label_table: samples_sql.FEATURES_WITH_LABELS,
    samples.export_matrix_by_project: samples_sql.EXPORT_TOTALS,
    genes.top_variable_genes: genes_sql.MOST_VARIABLE_GENES,
    genes.gene_profile_by_stage: genes_sql.STAGE_PROFILES,
    genes.project_marker_genes: genes_sql.PROJECT_MARKERS,
    genes.paired_tumor_normal: genes_sql.TUMOR_VS_NORMAL,
    genes.gene_age_trend: genes_sql.AGE_TRENDS,
    genes.gene_batch_effects: genes_sql.BATCH_EFFECTS,
    genes.gene_covariance: genes_sql.GENE_COVARIANCES,
    genes.gene_coexpression: genes_sql.COEXPRESSED_GENES,
    neighbors.knn_exact: neighbors_sql.NEAREST_NEIGHBORS,
    neighbors.knn_weights: neighbors_sql.MEMBERSHIP_WEIGHTS,
    neighbors.fuzzy_graph: neighbors_sql.FUZZY_EDGES,
    neighbors.neighbor_label_vote: neighbors_sql.PROJECT_VOTES,
    neighbors.label_agreement: neighbors_sql.LABEL_AGREEMENT,
    neighbors.neighbor_components: neighbors_sql.MUTUAL_COMPONENTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data, query):
    assert_matches_sql(query(spark, data), REFERENCE_SQL[query], data)


def test_silver_build_counts_match_reference_sql(spark, data):
    report = layers.silver_layer_build(spark, data).select("name", "n_rows", "n_ids")
    assert_matches_sql(report, layers_sql.SILVER_SIZES, data)
