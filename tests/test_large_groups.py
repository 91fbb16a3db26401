"""Force the large-data and skew code paths with low thresholds and check results are unchanged."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from countscape.operators import expression, gene_pairs
from countscape.operators.components import connected_components
from countscape.operators.joins import join_lookup, join_salted
from countscape.operators.matrix import CountMatrix
from countscape.operators.ordering import exact_quantiles, with_position
from countscape.operators.points import sum_arrays
from countscape.queries import genes_sql
from countscape.sources.snapshot import Snapshot
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    return spark.range(3000).selectExpr(key_expr, "id % 700 AS value")


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [(0, "hot"), (7, "cold"), (None, "none")], "key long, name string"
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    expected = skewed.join(lookup, "key", how).collect()
    assert_rows_equal(
        join_salted(skewed, lookup, ["key"], how, rows_per_task=50), expected
    )


def test_salted_join_distributes_hot_and_null_keys(skewed, lookup, many_partitions):
    joined = join_salted(skewed, lookup, ["key"], "left", rows_per_task=20)
    partition_counts = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 750


def test_lookup_is_broadcast_only_within_size_threshold(skewed, lookup):
    def has_broadcast_hint(df) -> bool:
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(join_lookup(skewed, lookup, "key"))
    assert not has_broadcast_hint(
        join_lookup(skewed, lookup, "key", broadcast_bytes=10)
    )


@pytest.mark.parametrize("max_ids", [1, 1000])
def test_preaggregating_skewed_ids_preserves_sums(spark, odd_data, max_ids):
    counts = Snapshot(spark, odd_data).gene_counts
    preaggregated = expression.preaggregate_skewed_ids(
        counts, max_rows=20, max_ids=max_ids
    )
    assert preaggregated.groupBy("id").count().agg(F.max("count")).first()[0] <= 20
    expected = counts.dropna(subset="gene_id").groupBy("id", "gene_id").sum("counts")
    assert_rows_equal(
        preaggregated.groupBy("id", "gene_id").sum("counts"), expected.collect()
    )


def test_positions_and_quantiles_are_correct_across_partitions(skewed, many_partitions):
    groups = {}
    for key, value in skewed.collect():
        groups.setdefault(key, []).append(value)
    expected_positions = [
        (key, value, position, len(values))
        for key, values in groups.items()
        for position, value in enumerate(sorted(values))
    ]
    positions = with_position(skewed, ["value"], ["key"])
    assert_rows_equal(
        positions.select("key", "value", "position", "group_size"), expected_positions
    )
    quartiles = [
        (key, *np.quantile(values, [0.25, 0.5]).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(skewed, "value", {"q1": 0.25, "q2": 0.5}, ["key"]), quartiles
    )


def test_sum_arrays_with_tree_aggregation(spark):
    df = spark.range(20, numPartitions=10).selectExpr(
        "id % 2 AS key", "array(1d, id) AS values"
    )
    assert_rows_equal(
        sum_arrays(df, 10, fan_in=3), [(0, [10.0, 90.0]), (1, [10.0, 100.0])]
    )


def test_gene_pairs_match_sql_with_multiple_tiles(spark, odd_data):
    matrix = CountMatrix.from_counts(Snapshot(spark, odd_data).gene_counts)
    assert_matches_sql(
        gene_pairs.compute_covariances(matrix, 5), genes_sql.GENE_COVARIANCES, odd_data
    )
    coexpressed = gene_pairs.find_coexpressed_genes(matrix, 10, 5)
    assert_matches_sql(coexpressed, genes_sql.COEXPRESSED_GENES, odd_data)


def test_gene_pairs_match_sql_with_multiple_sub_blocks(spark, odd_data, monkeypatch):
    monkeypatch.setattr(gene_pairs, "PATCH_GENES", 4)
    matrix = CountMatrix.from_counts(Snapshot(spark, odd_data).gene_counts)
    assert_matches_sql(
        gene_pairs.compute_covariances(matrix, 9), genes_sql.GENE_COVARIANCES, odd_data
    )
    top_two_sql = f"FROM ({genes_sql.COEXPRESSED_GENES}) WHERE rank <= 2"
    assert_matches_sql(
        gene_pairs.find_coexpressed_genes(matrix, 2, 9), top_two_sql, odd_data
    )


def test_connected_components_handles_path_and_star_graphs(spark, many_partitions):
    nodes = [f"n{idx:03}" for idx in np.random.default_rng(0).permutation(300)]
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[160], leaf) for leaf in nodes[161:290]),
    ]
    actual = connected_components(
        spark.createDataFrame(zip(nodes), "id string"),
        spark.createDataFrame(edges, "id_a string, id_b string"),
        edges_per_merge=10,
    )
    assert_rows_equal(
        actual, brute_force.find_connected_components(nodes, edges).items()
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.none() | st.sampled_from(["G1", "G2", "g1", "É"]),
            st.none() | st.integers(-(2**31), 2**31 - 1),
        ),
        min_size=4,
    )
)
def test_pack_samples_sums_and_standardizes_counts(spark, rows):
    packed = expression.pack_samples(
        spark.createDataFrame(rows, "id string, gene_id string, counts int")
    ).collect()
    pairs = Counter(
        (sample_id, gene) for sample_id, gene, _ in rows if gene is not None
    )
    assert [(row.id, gene) for row in sorted(packed) for gene in row.gene_id] == sorted(
        pairs
    )
    for row in packed:
        for gene, count in zip(row.gene_id, row.counts_arr, strict=True):
            assert count == brute_force.total(
                n for *key, n in rows if key == [row.id, gene]
            )
        z_scores = [score for score in row.norm_counts_arr if score is not None]
        if len(set(row.counts_arr) - {None}) < 2:
            assert z_scores == []
        else:
            assert (np.mean(z_scores), np.std(z_scores, ddof=1)) == pytest.approx(
                (0, 1), abs=1e-6
            )
