"""Sample quality checks: sequencing depth, run concordance, gene set consistency and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    isnull,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from countscape.functions.arrays import array_sum, median_of_sorted
from countscape.functions.statistics import pearson
from countscape.operators.expression import (
    preaggregate_skewed_ids,
    build_gene_arrays,
    filter_valid_counts,
)
from countscape.operators.joins import join_lookup
from countscape.operators.matrix import CountMatrix, explode_profiles
from countscape.operators.ordering import exact_quantiles, with_position
from countscape.session import checkpoint


def summarize_depth(counts_df: DataFrame, n_top: int = 20) -> DataFrame:
    """Summarize each id's row, gene and read counts, top-gene read fraction and relative depth."""
    is_invalid = isnull("gene_id") | isnull("counts")
    row_counts_df = counts_df.groupBy("id").agg(
        F.count("*").alias("n_rows"), count_if(is_invalid).alias("n_unusable")
    )
    counts_desc = col("falling")
    depths_df = (
        build_gene_arrays(filter_valid_counts(counts_df))
        .select("id", sort_array("counts_arr", asc=False).alias("falling"))
        .select(
            "id",
            size(counts_desc).alias("n_genes"),
            size(F.filter(counts_desc, lambda count: count > 0)).alias("n_detected"),
            array_sum(counts_desc).alias("total_counts"),
            median_of_sorted(counts_desc).alias("median_count"),
            array_sum(F.slice(counts_desc, 1, n_top)).alias("top_counts"),
        )
    )
    samples_df = checkpoint(
        row_counts_df.join(depths_df, "id", "left")
        .fillna(0, ["n_genes", "n_detected", "total_counts"])
        .withColumn("top_share", try_divide("top_counts", "total_counts"))
        .drop("top_counts")
    )
    median_depth = exact_quantiles(samples_df, "total_counts", {"median": 0.5}).scalar()
    return samples_df.withColumn(
        "depth_ratio", try_divide("total_counts", median_depth)
    )


def compute_run_concordance(counts_df: DataFrame) -> DataFrame:
    """Correlate each run of a resequenced sample with the sum of its other runs.

    A run is keyed by (id, landed_at). The other runs' counts are the sample total minus this run,
    so the cost is linear rather than quadratic in the number of runs.
    """
    valid_df = filter_valid_counts(counts_df)
    multi_run_ids_df = (
        valid_df.groupBy("id")
        .agg((F.min("landed_at") < F.max("landed_at")).alias("is_repeated"))
        .filter("is_repeated")
        .select("id")
    )
    # These can be a third of all rows, so scanning them twice is cheaper than materializing them.
    multi_run_df = join_lookup(valid_df, multi_run_ids_df, "id", "left_semi")
    run_counts_df = multi_run_df.groupBy("id", "landed_at", "gene_id").agg(
        F.sum("counts").alias("own")
    )
    totals_df = multi_run_df.groupBy("id", "gene_id").agg(
        F.sum("counts").alias("all_runs")
    )
    runs_df = (
        join_lookup(run_counts_df, totals_df, ["id", "gene_id"])
        .groupBy("id", "landed_at")
        .agg(
            F.count("*").cast("int").alias("n_genes"),
            F.sum("own").alias("total_counts"),
            pearson("own", col("all_runs") - col("own")).alias("correlation"),
        )
    )
    return with_position(runs_df, ["landed_at"], within=["id"]).select(
        "id",
        "landed_at",
        (col("position") + 1).alias("run_no"),
        "n_genes",
        "total_counts",
        "correlation",
    )


def compare_gene_sets(counts_df: DataFrame) -> DataFrame:
    """Compare each distinct gene set among the samples with the most common one.

    Packed arrays can be stacked directly into a matrix only if all samples share one gene set.
    """
    gene_sets_df = checkpoint(
        preaggregate_skewed_ids(counts_df)
        .groupBy("id")
        .agg(sort_array(array_distinct(collect_list("gene_id"))).alias("genes"))
        .groupBy("genes")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_ids"))
    )
    most_common_set = (
        gene_sets_df.orderBy(desc("n_ids"), "first_id")
        .limit(1)
        .select("genes")
        .scalar()
    )
    return gene_sets_df.withColumn("usual", most_common_set).select(
        "first_id",
        "n_ids",
        size("genes").alias("n_genes"),
        size(array_except("usual", "genes")).alias("n_missing"),
        size(array_except("genes", "usual")).alias("n_extra"),
    )


def find_project_outliers(matrix: CountMatrix, projects_df: DataFrame) -> DataFrame:
    """Flag profiles whose distance from their project's centroid exceeds Tukey's upper fence."""
    profiles_df = checkpoint(matrix.join(projects_df).profiles())
    centroids_df = (
        explode_profiles(profiles_df, "project_id")
        .groupBy("project_id", "position")
        .agg(avg("value").alias("mean"))
        .groupBy("project_id")
        .agg(
            sort_array(collect_list(struct("position", "mean")))["mean"].alias("center")
        )
    )
    squared_diffs = zip_with(
        "features", "center", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    distances_df = checkpoint(
        join_lookup(profiles_df, centroids_df, "project_id").select(
            "id", "project_id", F.round(distance, 4).alias("distance")
        )
    )
    quartiles_df = exact_quantiles(
        distances_df, "distance", {"q1": 0.25, "q3": 0.75}, ["project_id"]
    )
    upper_fence = col("q3") + 1.5 * (col("q3") - col("q1"))
    fences_df = quartiles_df.select("project_id", upper_fence.alias("fence"))
    return join_lookup(distances_df, fences_df, "project_id").select(
        *distances_df.columns,
        "fence",
        (col("distance") > col("fence")).alias("is_outlier"),
    )
