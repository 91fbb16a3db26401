"""Input file extraction and revision handling for nested metadata documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from countscape.operators.clinical import case_links
from countscape.operators.joins import join_lookup
from countscape.operators.ordering import exact_quantiles


def input_files(metadata: DataFrame) -> DataFrame:
    """Explode documents to one row per raw read file: file_id, data_format, platform, file_size."""
    return metadata.select("file_id", inline("analysis.input_files"))


def summarize_input_volume(metadata: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute file count and total, max and exact median size by project, format and platform."""
    keys = ["project_id", "data_format", "platform"]
    files = input_files(metadata).withColumnRenamed("file_id", "id")
    # Wrap the keys in a struct to make the join on `kind` null-safe.
    file_sizes = join_lookup(files, projects, "id", "left").select(
        struct(*keys).alias("kind"), "file_size"
    )
    totals = file_sizes.groupBy("kind").agg(
        count("*").alias("n_inputs"),
        count("file_size").alias("n_sized"),
        F.sum("file_size").alias("total_bytes"),
        F.max("file_size").alias("max_bytes"),
    )
    medians = exact_quantiles(
        file_sizes, "file_size", {"median_bytes": 0.5}, within=["kind"]
    )
    return totals.join(medians, "kind", "left").select("kind.*", "*").drop("kind")


def classify_revisions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Determine the upsert action for each file: 'inserted', 'updated' or 'kept'.

    A file is updated only by a strictly later `updated_datetime`; nulls are treated as earliest.
    The result includes the latest timestamp for each file.
    """
    updated_at = col("updated_datetime")
    is_new = col("is_new")
    files = (
        _union_stored_and_new(stored, new)
        .groupBy("file_id")
        .agg(
            bool_and(is_new).alias("only_new"),
            F.max(when(~is_new, updated_at)).alias("stored_time"),
            F.max(updated_at).alias("updated_datetime"),
        )
    )
    action = (
        when(col("only_new"), "inserted")
        .when(col("stored_time").eqNullSafe(updated_at), "kept")
        .otherwise("updated")
    )
    return files.select("file_id", action.alias("action"), "updated_datetime")


def select_latest_documents(
    stored: DataFrame, new: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return the distinct documents selected by `classify_revisions`, keeping all ties."""
    latest_revisions = revisions.select(
        "file_id",
        (col("action") != "kept").alias("new_wins"),
        col("updated_datetime").alias("winning_time"),
    )
    return (
        join_lookup(_union_stored_and_new(stored, new), latest_revisions, "file_id")
        .filter(col("is_new") == col("new_wins"))
        .filter(col("updated_datetime").eqNullSafe(col("winning_time")))
        .select(*stored.columns)
        .distinct()
    )


def with_case_ids(files: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add `case_ids`: a sorted array of the cases linked to each file_id, empty if none are."""
    cases = (
        case_links(metadata)
        .groupBy("file_id")
        .agg(sort_array(collect_list("case_id")).alias("case_ids"))
    )
    empty_array = array().cast("array<string>")
    return files.join(cases, "file_id", "left").withColumn(
        "case_ids", coalesce("case_ids", empty_array)
    )


def _union_stored_and_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .filter(col("file_id").isNotNull())
    )
