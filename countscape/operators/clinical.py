"""Join files to cases and cases to clinical records, and derive each sample's labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, explode, size, when

from countscape.functions.arrays import array_sum
from countscape.functions.clinical_values import (
    age_in_years,
    is_known,
    normalize_sample_type,
)
from countscape.operators.joins import join_lookup, join_salted
from countscape.schemas import LABEL_COLUMNS, STUDY_COLUMNS

GOLD_LABELS = ("file_id", *LABEL_COLUMNS)

# Every gold row repeats its sample's arrays, so keep the number of rows per write task small.
GOLD_ROWS_PER_TASK = 1000


def case_links(metadata: DataFrame) -> DataFrame:
    """Return the distinct (file_id, case_id) pairs in the metadata documents."""
    case_id = explode("associated_entities.case_id").alias("case_id")
    return metadata.select("file_id", case_id).distinct()


def cases_on_hold(clinical: DataFrame) -> DataFrame:
    """Return the `case_id` of each case with a Hold annotation."""
    on_hold = clinical.filter(col("classification") == "Hold")
    return on_hold.select(col("case_id0").alias("case_id")).dropna().distinct()


def study_records(clinical: DataFrame) -> DataFrame:
    """Select and deduplicate the study columns, which exclude per-treatment detail."""
    return clinical.select(*STUDY_COLUMNS).distinct()


def build_clinical_meta(
    clinical: DataFrame, metadata: DataFrame, sample_sheet: DataFrame
) -> DataFrame:
    """Build the silver clinical table by joining files to case records and sample sheet rows.

    A file appears once for each matching combination. `case_id0` is the case's UUID, while
    `case_id` is the barcode from the sample sheet.
    """
    file_records = _join_file_ids(study_records(clinical), metadata)
    detail_cols = [name for name in STUDY_COLUMNS if name != "project_id"]
    return file_records.join(sample_sheet, ["file_id", "project_id"]).select(
        "file_id", "project_id", *detail_cols, "case_id", "sample_type", "sample_id"
    )


def build_gold_rows(samples: DataFrame, clinical_meta: DataFrame) -> DataFrame:
    """Build the gold table by joining each sample to the labels of its `clinical_meta` rows."""
    labels = clinical_meta.select(col("file_id").alias("id"), *GOLD_LABELS)
    joined = join_salted(labels, samples, ["id"], rows_per_task=GOLD_ROWS_PER_TASK)
    return joined.select(*samples.columns, *GOLD_LABELS)


def summarize_gold(gold: DataFrame) -> DataFrame:
    """Return the row count, gene count, total reads and maximum score per sample and project."""
    return gold.groupBy("id", "project_id").agg(
        count("*").alias("n_rows"),
        F.max(size("counts_arr")).alias("n_genes"),
        F.max(array_sum(col("counts_arr"))).alias("total_counts"),
        F.max(array_max("norm_counts_arr")).alias("max_norm"),
    )


def validate_label_columns(columns: Sequence[str]) -> None:
    unknown = [name for name in columns if name not in GOLD_LABELS]
    if unknown:
        raise ValueError(
            f"unknown label columns {unknown}; choose from {list(GOLD_LABELS)}"
        )


def sample_labels(
    clinical: DataFrame,
    metadata: DataFrame,
    sample_sheet: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return each id's distinct values for the label `columns`, as the gold table would have them.

    Inputs are deduplicated before each join to avoid fan-out from duplicate rows.
    """
    validate_label_columns(columns)
    required_cols = [
        name for name in STUDY_COLUMNS if name in {"case_id0", "project_id", *columns}
    ]
    matched = _join_file_ids(clinical.select(*required_cols).distinct(), metadata).join(
        sample_sheet.select("file_id", "project_id").distinct(),
        ["file_id", "project_id"],
    )
    return matched.select(col("file_id").alias("id"), *columns).distinct()


def sample_projects(sample_sheet: DataFrame) -> DataFrame:
    """Return one non-null project per id, taking the minimum if its sample sheet rows conflict."""
    return _min_per_file(sample_sheet, col("project_id"), "project_id")


def sample_types(sample_sheet: DataFrame) -> DataFrame:
    """Return one lowercase sample type per id, omitting ids that have none."""
    return _min_per_file(
        sample_sheet, normalize_sample_type(col("sample_type")), "sample_type"
    )


def sample_ages(clinical: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the minimum valid age at diagnosis, in years, across the cases linked to each id."""
    return _min_over_linked_cases(
        clinical, metadata, age_in_years(col("age_at_diagnosis")), "age"
    )


def sample_tissues(clinical: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one known tissue of origin per id, omitting ids whose linked cases have none."""
    tissue = col("tissue_or_organ_of_origin")
    return _min_over_linked_cases(
        clinical, metadata, when(is_known(tissue), tissue), "tissue"
    )


def _join_file_ids(records: DataFrame, metadata: DataFrame) -> DataFrame:
    return records.join(
        case_links(metadata).withColumnRenamed("case_id", "case_id0"), "case_id0"
    )


def _min_over_linked_cases(
    clinical: DataFrame, metadata: DataFrame, value: Column, alias: str
) -> DataFrame:
    per_case = clinical.groupBy(col("case_id0").alias("case_id")).agg(
        F.min(value).alias(alias)
    )
    joined = join_lookup(case_links(metadata), per_case, "case_id")
    return _min_per_file(joined, col(alias), alias)


def _min_per_file(df: DataFrame, value: Column, alias: str) -> DataFrame:
    non_null = df.filter(col("file_id").isNotNull() & value.isNotNull())
    return non_null.groupBy(col("file_id").alias("id")).agg(F.min(value).alias(alias))
