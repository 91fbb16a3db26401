"""Between-sample count normalization methods, as alternatives to per-sample standardization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    exp,
    ln,
    size,
    sort_array,
)

from countscape.functions.arrays import median_of_sorted
from countscape.functions.vectors import to_list_array, to_matrix
from countscape.operators.expression import (
    build_gene_arrays,
    unpack_samples,
    filter_valid_counts,
)
from countscape.operators.joins import join_lookup
from countscape.operators.matrix import CountMatrix
from countscape.operators.points import Points
from countscape.session import checkpoint


def compute_size_factors(counts_df: DataFrame) -> DataFrame:
    """Compute each sample's size factor: the median ratio of its counts to per-gene baselines.

    A baseline is the gene's geometric mean (Anders and Huber, 2010), over positive counts only.
    """
    samples_df = checkpoint(build_gene_arrays(filter_valid_counts(counts_df)))
    detected_df = unpack_samples(samples_df).filter(col("counts") > 0)
    baselines_df = detected_df.groupBy("gene_id").agg(
        exp(avg(ln("counts"))).alias("baseline")
    )
    ratios = sort_array(collect_list(col("counts") / col("baseline")))
    return (
        join_lookup(detected_df, baselines_df, "gene_id")
        .groupBy("id")
        .agg(ratios.alias("ratios"))
        .select(
            "id",
            size("ratios").alias("n_genes"),
            median_of_sorted(col("ratios")).alias("size_factor"),
        )
    )


def quantile_normalized(matrix: CountMatrix) -> DataFrame:
    """Quantile-normalize each sample to the cohort's mean distribution (Bolstad et al., 2003).

    Each gene is assigned the mean count at its rank; tied genes get the mean over their ranks.
    """
    samples = Points.of(
        matrix.dense_counts().withColumnRenamed("counts_arr", "features")
    )
    rank_totals = samples.total(
        lambda rows: np.sort(rows, axis=1).sum(axis=0, dtype=float)
    )
    prefix_sums = np.concatenate([[0.0], np.cumsum(rank_totals)])
    n_samples = samples.count

    @arrow_udf("array<double>")
    def normalize(counts: pa.Array) -> pa.Array:
        rows = to_matrix(counts)
        normalized = np.empty(rows.shape)
        for row, output_row in zip(rows, normalized):
            _, tie_groups, n_tied = np.unique(
                row, return_inverse=True, return_counts=True
            )
            ends = np.cumsum(n_tied)
            output_row[:] = (
                (prefix_sums[ends] - prefix_sums[ends - n_tied]) / (n_tied * n_samples)
            )[tie_groups]
        return to_list_array(normalized)

    return samples.frame.select("id", normalize("features").alias("normalized_arr"))


def compute_log_cpm(matrix: CountMatrix) -> DataFrame:
    """Compute log2(1 + counts per million) as `features` for each sample with a positive count."""

    def to_log_cpm(counts: np.ndarray) -> list[pa.Array]:
        reads = np.maximum(counts, 0)
        totals = reads.sum(axis=1)
        return [
            to_list_array(
                np.log2(1 + 1e6 * reads / totals.clip(1)[:, None]), where=totals > 0
            )
        ]

    return matrix.map_counts(to_log_cpm, "features array<double>").dropna(
        subset="features"
    )
