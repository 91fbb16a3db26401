"""Tests for constant values across partitions, where Spark's merged variance is tiny but nonzero."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import broadcast, lit

from countscape.operators import expression, gene_pairs, gene_statistics, sample_quality
from countscape.operators.matrix import CountMatrix
from tests.comparison import assert_rows_equal


@pytest.fixture
def two_partitions(spark):
    """Yield a two-partition DataFrame, preventing AQE from coalescing it before aggregation."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(98, numPartitions=2).withColumnRenamed("id", "n")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def matrix(two_partitions):
    """Build a count matrix where the gene `steady` has 8 of every sample's 1,008 reads."""
    columns = (
        "string(n) AS id",
        "array(0, 1, 2) AS positions",
        "array(1000 - n, n, 8) AS counts",
    )
    return CountMatrix(
        two_partitions.selectExpr(*columns), ["falling", "rising", "steady"]
    )


def test_constant_sample_has_null_z_scores(two_partitions):
    counts = two_partitions.selectExpr(
        "'a' AS id", "string(n) AS gene_id", "1 AS counts"
    )
    assert_rows_equal(
        expression.standardize_rows(counts).select("counts_stand"), [(None,)] * 98
    )
    assert_rows_equal(expression.summarize_samples(counts), [("a", 98, 1, None)])


def test_constant_run_has_null_correlation(spark, two_partitions):
    counts = spark.range(400 * 2000).selectExpr(
        "string(id div 2000) AS id",
        "string(id % 1000) AS gene_id",
        "int(if(id % 2000 < 1000, 1 + id div 2000, id % 997)) AS counts",
        "timestamp_seconds(id % 2000 div 1000) AS landed_at",
    )
    assert_rows_equal(
        sample_quality.compute_run_concordance(counts).select("correlation"),
        [(None,)] * 800,
    )


def test_constant_age_returns_null_trends(matrix):
    ages = broadcast(matrix.sparse_rows.select("id", lit(20_000 / 365.25).alias("age")))
    expected = [(gene, 98, None, None) for gene in matrix.genes]
    assert_rows_equal(gene_statistics.compute_age_trends(matrix, ages), expected)


def test_constant_gene_is_excluded_from_coexpression(matrix):
    coexpressed_pairs = gene_pairs.find_coexpressed_genes(matrix).select(
        "gene_id", "partner_id"
    )
    assert_rows_equal(coexpressed_pairs, [("falling", "rising"), ("rising", "falling")])
