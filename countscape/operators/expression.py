"""Convert long-format counts (id, gene_id, counts) to one row of aligned arrays per sample.

The rows of a count file are colocated, so each task can collect them into lists map-side, and the
single shuffle carries one row per sample instead of one per count. This does not scale to skewed
ids, such as a control that is sequenced with every batch, so their rows are first summed per gene
across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    get,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    trunc,
)

from countscape.functions.arrays import array_sum, array_z_scores, sum_counts_by_gene
from countscape.functions.statistics import sample_stddev, z_score
from countscape.operators.joins import join_lookup

MAX_ROWS_PER_ID = 200_000
MAX_SKEWED_IDS = 1000
SKEW_DETECTION_ROWS = 2000


def landed_since(cutoff: datetime) -> Column:
    """Return a predicate for count rows that landed at or after `cutoff`, a UTC wall-clock time."""
    return col("landed_at") >= lit(cutoff.isoformat()).cast("timestamp_ntz")


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Keep rows with a non-null gene and count."""
    return counts.filter(col("gene_id").isNotNull() & col("counts").isNotNull())


def preaggregate_skewed_ids(
    counts: DataFrame, max_rows: int = MAX_ROWS_PER_ID, max_ids: int = MAX_SKEWED_IDS
) -> DataFrame:
    """Drop null genes and sum counts per gene for ids with more than about `max_rows` rows.

    If more than `max_ids` ids are skewed, all rows are aggregated. Skew is estimated by sampling,
    and the estimate does not affect final results.
    """
    rows = counts.filter(col("gene_id").isNotNull()).select("id", "gene_id", "counts")
    fraction = min(1.0, SKEW_DETECTION_ROWS / max_rows)
    sampled_sizes = counts.select("id").sample(fraction, seed=0).groupBy("id").count()
    skewed = sampled_sizes.filter(col("count") > fraction * max_rows)
    skewed_ids = [row.id for row in skewed.orderBy("id").take(max_ids + 1)]
    is_skewed = col("id").isin(skewed_ids) if len(skewed_ids) <= max_ids else lit(True)
    sums = (
        rows.filter(is_skewed)
        .groupBy("id", "gene_id")
        .agg(F.sum("counts").alias("counts"))
    )
    return rows.filter(~is_skewed).unionByName(sums)


def build_gene_arrays(counts: DataFrame) -> DataFrame:
    """Collect each id's genes (`gene_id`, in code-point order) and summed counts (`counts_arr`).

    Genes and counts are collected as pairs, so a gene whose counts are all null keeps its position.
    """
    return _collect_gene_arrays(preaggregate_skewed_ids(counts))


def pack_samples(counts: DataFrame) -> DataFrame:
    """Build the silver expression table: `build_gene_arrays` plus z-scores in `norm_counts_arr`.

    A z-score is null if the count is null or the sample's counts are constant.
    """
    return _with_z_scores(build_gene_arrays(counts))


def unpack_samples(samples: DataFrame) -> DataFrame:
    """Explode packed samples back to long format, with one row per id and gene."""
    pairs = arrays_zip(col("gene_id"), col("counts_arr").alias("counts"))
    return samples.select("id", inline(pairs))


def add_counts(samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge count rows for new or existing ids into the packed samples.

    Counts are additive, so the stored arrays can be used in place of a sample's earlier rows.
    """
    return _with_z_scores(
        _collect_gene_arrays(
            unpack_samples(samples).unionByName(preaggregate_skewed_ids(counts))
        )
    )


def get_counted_ids(counts: DataFrame) -> DataFrame:
    """Return the ids that `pack_samples` would produce, for callers that do not need the arrays."""
    return counts.filter(col("gene_id").isNotNull()).select("id").distinct()


def get_landing_months(counts: DataFrame) -> DataFrame:
    """Return each id's `batch`: the first day of the month its earliest valid count landed in."""
    month = trunc(F.min("landed_at").cast("date"), "month")
    return filter_valid_counts(counts).groupBy("id").agg(month.alias("batch"))


def standardize_rows(counts: DataFrame) -> DataFrame:
    """Add `counts_stand`, the z-score of each row's count within its id, keeping every row.

    The moments are joined back, because a window would sort all rows of an id in one task.
    """
    rows = counts.select("id", "gene_id", "counts")
    moments = rows.groupBy("id").agg(
        avg("counts").alias("mean"), sample_stddev("counts").alias("deviation")
    )
    score = z_score(col("counts"), col("mean"), col("deviation"))
    return join_lookup(rows, moments, "id").select(
        *rows.columns, score.alias("counts_stand")
    )


def probe_arrays(
    samples: DataFrame, positions: Sequence[int] = (0, 10, 20, 30)
) -> DataFrame:
    """Select each sample's raw and standardized counts at `positions`, or null if out of bounds."""
    return samples.select(
        "id",
        *(get("counts_arr", pos).alias(f"count_{pos}") for pos in positions),
        *(get("norm_counts_arr", pos).alias(f"norm_{pos}") for pos in positions),
    )


def summarize_samples(counts: DataFrame) -> DataFrame:
    """Compute each sample's number of genes, max count and max z-score without building arrays."""
    sums = (
        counts.dropna(subset="gene_id")
        .groupBy("id", "gene_id")
        .agg(F.sum("counts").alias("n"))
    )
    return sums.groupBy("id").agg(
        F.count("*").cast("int").alias("n_genes"),
        F.max("n").alias("max_count"),
        z_score(F.max("n"), avg("n"), sample_stddev("n")).alias("max_norm"),
    )


def preview(counts: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return a deterministic preview: the first `n_rows` by id, gene and count, numbered from 1."""
    columns = ["id", "gene_id", "counts"]
    first_rows = counts.orderBy(*map(asc_nulls_last, columns)).limit(n_rows)
    nulls_last_keys = [key for name in columns for key in (isnull(name), col(name))]
    return (
        first_rows.agg(sort_array(collect_list(struct(*nulls_last_keys))).alias("rows"))
        .select(posexplode("rows"))
        .select(
            (col("pos") + 1).alias("position"), *(f"col.{name}" for name in columns)
        )
    )


def get_top_genes(counts: DataFrame, n_genes: int = 10) -> DataFrame:
    """Return each sample's top genes by count, with their share of its total reads."""
    reads = transform("counts_arr", lambda count: greatest(count, lit(0)))
    negated = transform("counts_arr", lambda count: -count).alias("negated")
    top_genes = F.slice(sort_array(arrays_zip(negated, col("gene_id"))), 1, n_genes)
    return (
        build_gene_arrays(filter_valid_counts(counts))
        .select("id", array_sum(reads).alias("total"), top_genes.alias("top"))
        .select("id", "total", posexplode_outer("top"))
        .filter(col("col.negated") < 0)
        .select(
            "id",
            "col.gene_id",
            (col("pos") + 1).alias("rank"),
            (-col("col.negated")).alias("counts"),
            (-col("col.negated") / col("total")).alias("share"),
        )
    )


def _collect_gene_arrays(counts: DataFrame) -> DataFrame:
    sorted_pairs = sort_array(collect_list(struct("gene_id", "counts")))
    return (
        counts.groupBy("id")
        .agg(sorted_pairs.alias("cells"))
        .select("id", sum_counts_by_gene(col("cells")).alias("cells"))
        .select("id", "cells.gene_id", col("cells.counts").alias("counts_arr"))
    )


def _with_z_scores(arrays: DataFrame) -> DataFrame:
    scores = array_z_scores(col("counts_arr")).alias("norm_counts_arr")
    return arrays.select("id", scores, "gene_id", "counts_arr")
