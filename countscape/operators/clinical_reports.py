"""Reports on the clinical records: project sizes, conflicts, completeness and label frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    size,
    sort_array,
)

from countscape.functions.clinical_values import is_known
from countscape.operators.clinical import study_records
from countscape.operators.ordering import with_position
from countscape.schemas import LABEL_COLUMNS, STUDY_COLUMNS


def project_sizes(clinical: DataFrame) -> DataFrame:
    """Count clinical rows (`total_samples`) and distinct cases per project, largest first."""
    sizes = clinical.groupBy("project_id").agg(
        count("*").alias("total_samples"), count_distinct("case_id0").alias("n_cases")
    )
    ranked = with_position(sizes, [desc("total_samples"), asc_nulls_last("project_id")])
    position = (col("position") + 1).cast("int").alias("position")
    return ranked.select(*sizes.columns, position).orderBy("position")


def find_conflicts(clinical: DataFrame) -> DataFrame:
    """Find study columns with conflicting values for a case; each variant repeats its gold rows."""
    columns = [name for name in STUDY_COLUMNS if name != "case_id0"]
    value_counts = (
        study_records(clinical.filter(col("case_id0").isNotNull()))
        .unpivot("case_id0", columns, "column_name", "value")
        .groupBy("case_id0", "column_name", "value")
        .agg(count("*").alias("n_variants"))
    )
    distinct_values = value_counts.groupBy("case_id0", "column_name").agg(
        sort_array(collect_list("value")).alias("found_values"),
        bool_or(isnull("value")).alias("has_null"),
        F.sum("n_variants").alias("n_variants"),
    )
    return distinct_values.filter(
        size("found_values") + col("has_null").cast("int") > 1
    )


def compute_completeness(clinical: DataFrame) -> DataFrame:
    """Count the cases with at least one known value, per project and study column."""
    columns = [name for name in STUDY_COLUMNS if name not in ("case_id0", "project_id")]
    known_by_case = (
        clinical.filter(col("case_id0").isNotNull())
        .groupBy("project_id", "case_id0")
        .agg(*(bool_or(is_known(col(name))).alias(name) for name in columns))
    )
    return (
        known_by_case.unpivot("project_id", columns, "column_name", "known")
        .groupBy("project_id", "column_name")
        .agg(count("*").alias("n_cases"), count_if("known").alias("n_known"))
        .withColumn("known_share", col("n_known") / col("n_cases"))
    )


def label_counts(gold: DataFrame) -> DataFrame:
    """Count gold rows and distinct samples for each value of each label column."""
    return (
        gold.unpivot("file_id", list(LABEL_COLUMNS), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("n_rows"), count_distinct("file_id").alias("n_ids"))
    )
