"""Per-gene statistics across samples: variance, group means, contrasts, trends and sketches.

Each is an aggregation keyed by gene with a map-side combine, so shuffle size depends on the number
of genes and groups rather than on the number of samples in the largest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    xxhash64,
)

from countscape.functions.clinical_values import normalize_sample_type
from countscape.functions.statistics import pearson, slope
from countscape.operators.expression import filter_valid_counts
from countscape.operators.joins import join_lookup
from countscape.operators.matrix import CountMatrix, explode_profiles
from countscape.session import checkpoint

# Standard errors below this threshold are floating-point noise and are not used for scoring.
MIN_SPREAD = 1e-9


def find_most_variable_genes(matrix: CountMatrix, n_genes: int = 200) -> DataFrame:
    """Return the top genes by variance of standardized counts across profiles, ranked from 1."""
    is_detected = get("counts_arr", col("position")) > 0
    gene_stats = (
        explode_profiles(matrix.profiles(with_counts=True), "counts_arr")
        .groupBy("position")
        .agg(
            avg("value").alias("mean_norm"),
            var_samp("value").alias("variance"),
            count_if(is_detected).alias("n_detected"),
        )
        .filter(col("variance").isNotNull())
        .select((-F.round("variance", 9)).alias("order"), "*")
    )
    ranked = (
        gene_stats.orderBy("order", "position")
        .limit(n_genes)
        .agg(sort_array(collect_list(struct("*"))).alias("top"))
        .select(posexplode("top"))
        .select((col("pos") + 1).alias("rank"), "col.*")
    )
    return matrix.name_genes(ranked).select(
        "gene_id", "rank", "mean_norm", "variance", "n_detected"
    )


def summarize_group_profiles(matrix: CountMatrix, memberships: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum standardized count per gene and group.

    `memberships` must have distinct rows of an id and the key columns of a group it belongs to.
    """
    group_cols = [name for name in memberships.columns if name != "id"]
    gene_stats = (
        explode_profiles(matrix.join(memberships).profiles(), *group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            count("*").alias("n_ids"),
            avg("value").alias("mean_norm"),
            F.min("value").alias("min_norm"),
            F.max("value").alias("max_norm"),
        )
    )
    return matrix.name_genes(gene_stats).select(
        *group_cols, "gene_id", "n_ids", "mean_norm", "min_norm", "max_norm"
    )


def find_project_markers(
    matrix: CountMatrix, projects: DataFrame, n_genes: int = 20
) -> DataFrame:
    """Return the `marker_genes` of each project, excluding profiles without a project."""
    return marker_genes(matrix, matrix.join(projects).profiles(), "project_id", n_genes)


def marker_genes(
    matrix: CountMatrix, profiles: DataFrame, group: str, n_genes: int = 20
) -> DataFrame:
    """Return each group's top genes by one-vs-rest Welch t-statistic.

    `profiles` holds the matrix's profiles plus the column named by `group`. The moments of the rest
    are derived by subtracting the group's from the cohort's, so a single pass covers every group.
    """
    n = col("n")
    mean = col("mean")
    sum_squares = col("squares")
    by_gene = Window.partitionBy("position")
    moments = (
        explode_profiles(profiles, group)
        .groupBy(group, "position")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            (var_pop("value") * count("*")).alias("squares"),
        )
        .withColumn("n_others", F.sum(n).over(by_gene) - n)
        .withColumn(
            "lead", mean - F.sum(n * mean).over(by_gene) / F.sum(n).over(by_gene)
        )
    )
    n_others = col("n_others")
    centered_mean = col("lead")
    mean_diff = centered_mean * (n + n_others) / n_others
    ss_between_others = col("among_all") - n * centered_mean * mean_diff
    # If the other groups have equal means, the subtraction leaves only rounding error.
    ss_between_others = when(
        ss_between_others > 1e-12 * col("among_all"), ss_between_others
    ).otherwise(0.0)
    others_variance = (col("within_all") - sum_squares + ss_between_others) / (
        n_others - 1
    )
    std_error = sqrt(sum_squares / (n - 1) / n + others_variance / n_others)
    rank_window = Window.partitionBy(group).orderBy(
        F.round("t_score", 6).desc(), "position"
    )
    markers = (
        moments.withColumn("within_all", F.sum(sum_squares).over(by_gene))
        .withColumn("among_all", F.sum(n * centered_mean * centered_mean).over(by_gene))
        .withColumn("error", when((n >= 2) & (n_others >= 2), std_error))
        .filter(col("error") >= MIN_SPREAD)
        .withColumns({"mean_diff": mean_diff, "t_score": mean_diff / col("error")})
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n_genes)
    )
    return matrix.name_genes(markers).select(
        group, "gene_id", "rank", "mean_diff", "t_score"
    )


def compare_tumor_to_normal(matrix: CountMatrix, sample_sheet: DataFrame) -> DataFrame:
    """Run a paired t-test per project and gene over cases with both tumor and normal samples."""
    case_keys = ["project_id", "case_id"]
    sample_type = normalize_sample_type(col("sample_type"))
    is_tumor = col("is_tumor")
    labeled_samples = (
        sample_sheet.filter(sample_type.isin("tumor", "normal"))
        .select(
            *case_keys,
            col("file_id").alias("id"),
            (sample_type == "tumor").alias("is_tumor"),
        )
        .dropna()
        .distinct()
    )
    paired_cases = (
        labeled_samples.groupBy(*case_keys)
        .agg((F.min(is_tumor) < F.max(is_tumor)).alias("both"))
        .filter("both")
    )
    paired_samples = join_lookup(labeled_samples, paired_cases, case_keys, "left_semi")
    value = col("value")
    difference = avg(when(is_tumor, value)) - avg(when(~is_tumor, value))
    gene_stats = (
        explode_profiles(matrix.join(paired_samples).profiles(), *case_keys, "is_tumor")
        .groupBy(*case_keys, "position")
        .agg(difference.alias("difference"))
        .filter(col("difference").isNotNull())
        .groupBy("project_id", "position")
        .agg(
            count("*").alias("n_cases"),
            avg("difference").alias("mean_diff"),
            stddev_samp("difference").alias("deviation"),
        )
    )
    t_score = col("mean_diff") * sqrt("n_cases") / col("deviation")
    return matrix.name_genes(gene_stats).select(
        "project_id",
        "gene_id",
        "n_cases",
        "mean_diff",
        when(col("deviation") >= MIN_SPREAD, t_score).alias("t_score"),
    )


def compute_age_trends(matrix: CountMatrix, ages: DataFrame) -> DataFrame:
    """Compute each gene's slope and correlation of standardized counts against `ages` (id, age)."""
    trends = (
        explode_profiles(matrix.join(ages).profiles(), "age")
        .groupBy("position")
        .agg(
            count("*").alias("n_ids"),
            slope("value", "age").alias("slope"),
            pearson("value", "age").alias("correlation"),
        )
    )
    return (
        matrix.gene_table()
        .join(trends, "position", "left")
        .select(
            "gene_id", coalesce("n_ids", lit(0)).alias("n_ids"), "slope", "correlation"
        )
    )


def compute_batch_effects(matrix: CountMatrix, batches: DataFrame) -> DataFrame:
    """Compute the fraction of each gene's within-project variance that is explained by batch.

    `batches` maps ids to a project_id and a batch. This is a nested ANOVA: a gene with a high
    `batch_share` and `f_score` separates samples in an embedding by when they were sequenced.
    """
    n, mean = col("n"), col("mean")
    by_project = Window.partitionBy("position", "project_id")
    gene_stats = (
        explode_profiles(matrix.join(batches).profiles(), "project_id", "batch")
        .groupBy("position", "project_id", "batch")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("var"),
        )
        .withColumn(
            "lead", mean - F.sum(n * mean).over(by_project) / F.sum(n).over(by_project)
        )
        .groupBy("position")
        .agg(
            F.sum(n).alias("n_ids"),
            count("*").alias("n_batches"),
            count_distinct("project_id").alias("n_projects"),
            F.sum(n * col("lead") ** 2).alias("between"),
            F.sum(n * col("var")).alias("within"),
        )
    )
    between = col("between")
    within = col("within")
    n_batches = col("n_batches")
    f_score = try_divide(between, n_batches - col("n_projects")) / (
        within / (col("n_ids") - n_batches)
    )
    return matrix.name_genes(gene_stats).select(
        "gene_id",
        "n_ids",
        when(between + within >= MIN_SPREAD, between / (between + within)).alias(
            "batch_share"
        ),
        when(within >= MIN_SPREAD, f_score).alias("f_score"),
    )


def estimate_count_quantiles(counts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each gene's raw count quartiles and 99th percentile (rank error 1 / accuracy)."""
    percentiles = (25, 50, 75, 99)
    gene_stats = (
        filter_valid_counts(counts)
        .groupBy("gene_id")
        .agg(
            count("*").alias("n_values"),
            F.min("counts").alias("min_count"),
            F.max("counts").alias("max_count"),
            percentile_approx("counts", [p / 100 for p in percentiles], accuracy).alias(
                "found"
            ),
        )
    )
    columns = {
        f"p{percentile}": col("found")[i] for i, percentile in enumerate(percentiles)
    }
    return gene_stats.withColumns(columns).drop("found")


def estimate_detection_counts(counts: DataFrame, projects: DataFrame) -> DataFrame:
    """Estimate the number of samples in which each gene is detected, per project and overall.

    HyperLogLog sketches avoid shuffling the ids, with an error of about 1 percent. Each sample
    belongs to one project, so the overall count is the sum over projects.
    """
    detected = counts.filter(col("gene_id").isNotNull() & (col("counts") > 0))
    per_project = checkpoint(
        join_lookup(detected.select("id", "gene_id"), projects, "id", "left")
        .select("project_id", "gene_id", xxhash64("id").alias("id_hash"))
        .groupBy("project_id", "gene_id")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(hll_sketch_agg("id_hash", 13)).alias("n_ids"),
        )
    )
    overall = per_project.groupBy("gene_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_ids").alias("n_ids")
    )
    return per_project.select(lit("project").alias("scope"), "*").unionByName(
        overall.withColumn("scope", lit("all")), allowMissingColumns=True
    )
