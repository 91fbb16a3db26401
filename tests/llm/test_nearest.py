"""Tests the projection index against brute-force cosine similarity in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from countscape.functions.distributions import chi_square_quantile
from countscape.llm import queries
from countscape.llm.kd_tree import KdTree, PointIndex
from countscape.llm.nearest import IndexSettings, Query, VectorIndex, search_top_k
from tests.comparison import assert_rows_equal
from tests.llm import corpora


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def check_scores_and_get_recall(
    rows: list, matrix: np.ndarray, query_stride: int
) -> float:
    """Assert that each query has five ranked neighbors with exact scores, and return recall@5."""
    unit_vectors, n_hits = normalize_rows(matrix), 0
    assert len(rows) == 5 * len(matrix[::query_stride])
    for query_id in range(0, len(matrix), query_stride):
        neighbors = sorted(row[1:] for row in rows if row.query_id == query_id)
        ranks, ids, scores = zip(*neighbors)
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert ranks == (1, 2, 3, 4, 5) and len({query_id, *ids}) == 6
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        assert neighbors == sorted(neighbors, key=lambda row: (-row[2], row[1]))
        cosines[query_id] = -2
        n_hits += len({*ids} & {*np.argsort(-cosines, kind="stable")[:5].tolist()})
    return n_hits / len(rows)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, 48))
    return centers[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 48)) / 5


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, medium_data):
    matrix = np.array(
        [vector for _, vector in sorted(corpora.read(medium_data, "embeddings"))]
    )
    assert (
        check_scores_and_get_recall(
            queries.nearest_embeddings(spark, medium_data).collect(), matrix, 50
        )
        >= 0.9
    )


@pytest.mark.parametrize("shape", ["clustered", "random", "copies"])
def test_recall_holds_across_many_cells(spark, clustered, shape):
    matrix = {
        "clustered": clustered,
        "random": np.random.default_rng(1).normal(size=clustered.shape),
        "copies": np.where(np.arange(3000)[:, None] % 3 == 0, clustered[0], clustered),
    }[shape]
    vectors = corpora.frame(spark, enumerate(matrix.tolist()), "embeddings")
    index = VectorIndex.build(vectors, IndexSettings(block_rows=64, sample_rows=200))
    assert index.vectors.count() == 3000
    assert (
        check_scores_and_get_recall(
            index.search(vectors.filter("vec_id % 10 = 0"), 5).collect(), matrix, 10
        )
        > 0.95
    )


def test_duplicate_vectors_return_smallest_ids_excluding_self(spark):
    rows = [*((vec_id, [1, 0]) for vec_id in [0, 0, 1, *range(300)]), (300, [0, 1])]
    vectors = corpora.frame(spark, rows, "embeddings")
    expected = [
        (query_id, rank, neighbor_id, float(query_id < 300))
        for query_id in range(301)
        for rank, neighbor_id in zip((1, 2), sorted({0, 1, 2} - {query_id}))
    ]
    index = VectorIndex.build(vectors, IndexSettings(block_rows=64))
    assert_rows_equal(index.search(vectors, 2), expected)


def test_early_termination_skips_most_clustered_vectors(clustered):
    class RowReadCounter:
        n_read = 0

        def take(self, indices, axis):
            self.n_read += len(indices)
            return unit_vectors.take(indices, axis)

    unit_vectors = normalize_rows(clustered)
    read_counter = RowReadCounter()
    points = unit_vectors @ np.random.default_rng(2).normal(size=(48, 12))
    query = Query(0, unit_vectors[0], points[0], -math.inf)
    quantile = chi_square_quantile(0.98, 12)
    ids, _ = search_top_k(
        query, PointIndex(points), np.arange(3000), read_counter, 5, quantile
    )
    assert ids.tolist() == np.argsort(-unit_vectors @ unit_vectors[0])[1:6].tolist()
    assert read_counter.n_read < 300


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        (0, [1, 0]),
        (9, [1e300, 0]),
        (8, [1e-300]),
        (8, [1e-300]),
        (7, [0, 0, 2]),
        (7, [-1]),
    ]
    vectors = corpora.frame(
        spark, [*rows, (None, [1, 0]), *enumerate(invalid, 1)], "embeddings"
    )
    result = VectorIndex.build(vectors).search(vectors.filter("vec_id < 7"), 5)
    assert_rows_equal(result, [(0, 1, 8, 1.0), (0, 2, 9, 1.0), (0, 3, 7, 0.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    data_dir = corpora.write(tmp_path, embeddings=rows)
    assert queries.nearest_embeddings(spark, data_dir).collect() == []


def test_kd_tree_orders_points_by_distance_and_finds_all_leaves_in_range():
    points = np.random.default_rng(3).normal(size=(2000, 3)).round(1)
    squared_distances = np.square(points - points[0]).sum(axis=1)
    order = np.concatenate(
        [indices for indices, _, _ in PointIndex(points).nearest_first(points[0])]
    )
    assert sorted(order) == list(range(2000))
    assert squared_distances[order] == pytest.approx(np.sort(squared_distances))

    tree = KdTree.fit(points, 6)
    leaves = set(tree.leaves_within(points[0], 0.255))
    assert (
        set(tree.leaf_of(points[squared_distances <= 0.255])) <= leaves
        and len(leaves) < 20
    )
