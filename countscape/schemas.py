"""Schemas and column lists for the raw files and derived tables."""

MANIFEST = "id string, filename string, md5 string, size bigint, state string"

GENE_COUNTS = "id string, gene_id string, counts int, landed_at timestamp_ntz"

METADATA_DOCUMENT = """
    file_id string,
    file_name string,
    updated_datetime string,
    associated_entities array<struct<case_id: string, entity_id: string, entity_type: string>>,
    analysis struct<
        workflow_type: string,
        input_files: array<struct<data_format: string, platform: string, file_size: bigint>>
    >
"""

# Maps sample sheet headers to snake_case column names.
SAMPLE_SHEET_HEADERS = {
    "File ID": "file_id",
    "Project ID": "project_id",
    "Case ID": "case_id",
    "Sample Type": "sample_type",
    "Sample ID": "sample_id",
}

# Clinical columns kept in the silver layer, in portal export order. The export header contains
# `case_id` twice, at positions 0 (the case) and 40 (the annotation).
STUDY_COLUMNS = (
    "case_id0",
    "project_id",
    "ethnicity",
    "gender",
    "race",
    "vital_status",
    "year_of_birth",
    "age_at_diagnosis",
    "ajcc_clinical_m",
    "ajcc_clinical_n",
    "ajcc_clinical_stage",
    "ajcc_clinical_t",
    "ajcc_pathologic_m",
    "ajcc_pathologic_n",
    "ajcc_pathologic_stage",
    "ajcc_pathologic_t",
    "anaplasia_present",
    "anaplasia_present_type",
    "ann_arbor_pathologic_stage",
    "case_id40",
    "case_submitter_id",
    "category",
    "classification",
    "entity_id",
    "entity_type",
    "classification_of_tumor",
    "icd_10_code",
    "masaoka_stage",
    "morphology",
    "percent_tumor_invasion",
    "primary_diagnosis",
    "synchronous_malignancy",
    "tissue_or_organ_of_origin",
    "tumor_focality",
    "tumor_grade",
    "tumor_stage",
)

# Clinical columns included in the gold table and available for coloring the sample map.
LABEL_COLUMNS = (
    "project_id",
    "ethnicity",
    "gender",
    "race",
    "category",
    "classification",
    "classification_of_tumor",
    "icd_10_code",
    "masaoka_stage",
    "primary_diagnosis",
    "tissue_or_organ_of_origin",
    "tumor_grade",
    "tumor_stage",
)
