"""Deterministic sampling of the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, xxhash64

from countscape.operators.ordering import with_position


def stratified_sample(
    ids_df: DataFrame,
    projects_df: DataFrame,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / downsample_factor) of each project's n ids, with weights summing to n.

    Ids are selected in order of a seeded hash, so the sample is unaffected by row order or task
    retries. Ids without a project form their own stratum.
    """
    population_df = ids_df.select("id").distinct().join(projects_df, "id", "left")
    ranked_df = with_position(
        population_df, [xxhash64(lit(seed), "id"), "id"], ["project_id"]
    )
    sample_size = ceil(col("group_size") / downsample_factor)
    return ranked_df.filter(col("position") < sample_size).select(
        "id",
        "project_id",
        col("group_size").alias("n_population"),
        (col("group_size") / sample_size).alias("weight"),
    )
