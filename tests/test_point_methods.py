"""Test search, dimensionality reduction and layouts against NumPy on multi-block synthetic data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import upper

from countscape.functions.vectors import to_list_array
from countscape.operators import cells, map_summaries
from countscape.operators.map_tiles import build_tile_pyramid
from countscape.operators.neighbors import (
    approximate_neighbors,
    links_within,
    nearest_neighbors,
    pairs_within,
    search_with_block_visits,
)
from countscape.operators.pca import principal_components
from countscape.operators.points import Points
from countscape.operators.space_index import SpaceIndex
from countscape.operators.spectral import compute_spectral_embedding
from countscape.session import checkpoint, create_local_dataframe
from tests import brute_force
from tests.comparison import assert_rows_equal

N_POINTS, N_CLUSTERS = 1200, 6


def name(number: int) -> str:
    return f"p{number:04}"


def make_points(spark, matrix: np.ndarray) -> Points:
    ids = [name(number) for number in range(len(matrix))]
    df = create_local_dataframe(
        spark, "id string, features array<double>", ids, to_list_array(matrix)
    )
    return Points.of(df.repartition(5))


def find_exact_neighbors(
    matrix: np.ndarray, queries: np.ndarray | None = None
) -> list[tuple]:
    distances = brute_force.compute_pairwise_distances(
        matrix if queries is None else queries, matrix
    ).round(4)
    return [
        (name(query), name(neighbor), rank, float(distances[query, neighbor]))
        for query, neighbors in enumerate(
            brute_force.find_nearest_neighbors(matrix, queries=queries)
        )
        for rank, neighbor in enumerate(neighbors, 1)
    ]


@pytest.fixture(scope="module")
def clustered():
    """Generate points with more dimensions than a sketch, with point n in cluster n % 6."""
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(N_POINTS, 90)) * np.geomspace(2, 0.2, 90)
    return (
        3 * rng.normal(size=(N_CLUSTERS, 90))[np.arange(N_POINTS) % N_CLUSTERS] + noise
    )


@pytest.fixture(scope="module")
def with_copies(clustered):
    """Return the clustered points with every third point replaced by a duplicate of the first."""
    return np.where(np.arange(N_POINTS)[:, None] % 3 == 0, clustered[0], clustered)


@pytest.mark.parametrize("block_rows", [40, 500])
def test_exact_search_matches_brute_force(spark, clustered, block_rows):
    index = SpaceIndex.build(make_points(spark, clustered), block_rows=block_rows)
    assert_rows_equal(nearest_neighbors(index), find_exact_neighbors(clustered))


def test_external_queries_match_brute_force_with_blocks_smaller_than_k(
    spark, clustered
):
    index = SpaceIndex.build(make_points(spark, clustered[:200]), block_rows=12)
    queries = np.vstack([clustered[200:260], 50 * clustered[:1]])
    queries_df = make_points(spark, queries).frame.withColumn("id", upper("id"))
    expected = [
        (query.upper(), *rest)
        for query, *rest in find_exact_neighbors(clustered[:200], queries)
    ]
    assert_rows_equal(nearest_neighbors(index, queries=Points.of(queries_df)), expected)


def test_vector_replication_is_stable_for_8x_larger_cohort(spark):
    def measure_replication_factor(n_points: int) -> float:
        rng = np.random.default_rng(5)
        centers = rng.normal(size=(N_CLUSTERS, 200))
        axes = rng.normal(size=(2, 200))
        offsets = (
            rng.normal(size=(n_points, 2)) @ axes
            + rng.normal(size=(n_points, 200)) / 50
        )
        points = make_points(
            spark, 3 * centers[np.arange(n_points) % N_CLUSTERS] + offsets
        )
        _, visits = search_with_block_visits(
            SpaceIndex.build(points, block_rows=100), points, k=15, decimals=4
        )
        return 1 + visits.count() / n_points

    small_factor = measure_replication_factor(1500)
    large_factor = measure_replication_factor(12_000)
    assert large_factor < 1.5 * small_factor


def test_queries_are_not_replicated_per_searched_block(spark):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    # Pure noise has no cluster structure, so none of the 20 blocks can be pruned.
    noise = np.random.default_rng(6).normal(size=(400, 300))
    index = SpaceIndex.build(make_points(spark, noise), block_rows=20)
    bytes_before = get_shuffle_write_bytes()
    assert_rows_equal(nearest_neighbors(index), find_exact_neighbors(noise))
    assert get_shuffle_write_bytes() - bytes_before < 1.5 * noise.nbytes


def test_lower_bounds_are_valid_and_prune_most_cells(spark, clustered):
    index_cells = SpaceIndex.build(make_points(spark, clustered)).cells
    bounds = index_cells.lower_bounds(clustered[:100])[:, index_cells.homes(clustered)]
    distances = brute_force.compute_pairwise_distances(clustered[:100], clustered)
    assert (bounds <= distances).all()
    assert (bounds > np.sort(distances)[:, [15]]).mean() > 0.75


def test_search_is_exact_when_cell_count_exceeds_margin_limit(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_CELLS_WITH_MARGINS", 4)
    monkeypatch.setattr(cells, "MAX_SAMPLE_ROWS", 50)
    index = SpaceIndex.build(make_points(spark, clustered), fine=True)
    assert index.cells.margins is None
    assert_rows_equal(nearest_neighbors(index), find_exact_neighbors(clustered))


def test_duplicate_points_break_ties_by_smallest_id(spark, with_copies):
    index = SpaceIndex.build(make_points(spark, with_copies))
    assert index.may_hold_many_copies(n_harmless=120)
    assert_rows_equal(nearest_neighbors(index), find_exact_neighbors(with_copies))


def test_grid_points_break_ties_by_smallest_id(spark):
    grid = np.indices((20, 20)).reshape(2, -1).T.astype(float)
    assert_rows_equal(
        nearest_neighbors(SpaceIndex.build(make_points(spark, grid))),
        find_exact_neighbors(grid),
    )


def test_approximate_search_meets_recall_target_with_small_blocks(spark, clustered):
    index = SpaceIndex.build(make_points(spark, clustered), fine=True, block_rows=20)
    actual = {row[:2] for row in approximate_neighbors(index).collect()}
    expected = {row[:2] for row in find_exact_neighbors(clustered)}
    assert len(actual) == len(expected)
    assert len(actual & expected) > 0.93 * len(expected)


def test_radius_search_matches_brute_force(spark, clustered):
    distances = brute_force.compute_pairwise_distances(clustered, clustered)
    pair_indices = np.argwhere(np.triu(distances <= 9, 1))
    assert len(pair_indices) > 100
    pairs = pairs_within(
        SpaceIndex.build(make_points(spark, clustered), block_rows=100), 9
    )
    assert_rows_equal(
        pairs, [(name(a), name(b), float(distances[a, b])) for a, b in pair_indices]
    )


def test_near_duplicates_are_connected_without_emitting_all_pairs(spark, with_copies):
    matrix = with_copies + np.random.default_rng(4).normal(
        scale=0.1, size=with_copies.shape
    )
    ids = [name(number) for number in range(N_POINTS)]
    pair_indices = np.argwhere(
        np.triu(brute_force.compute_pairwise_distances(matrix, matrix) <= 9, 1)
    )
    edges = links_within(
        SpaceIndex.build(make_points(spark, matrix), block_rows=100), 9
    ).collect()
    assert len(edges) < len(pair_indices) / 20
    pairs = [(name(a), name(b)) for a, b in pair_indices]
    assert brute_force.find_connected_components(
        ids, edges
    ) == brute_force.find_connected_components(ids, pairs)


def test_iterative_pca_matches_reference_on_wide_data(spark, clustered):
    actual = principal_components(make_points(spark, clustered), 5, block_cells=900)
    axes, variances = brute_force.compute_principal_axes(clustered, 5)
    assert actual.variances == pytest.approx(variances, rel=1e-6)
    assert actual.axes == pytest.approx(axes, abs=1e-3)


def test_spectral_coordinates_are_distinct_for_small_components_and_isolated_points(
    spark, clustered
):
    edges = [(name(a), name(b), 1.0) for a, b in [(0, 1), (2, 3), (3, 4)]]
    embedding = compute_spectral_embedding(
        SpaceIndex.build(make_points(spark, clustered[:6])),
        spark.createDataFrame(edges, "id_a string, id_b string, strength double"),
    )
    coordinates = np.array([row[1:] for row in embedding.collect()])
    assert np.isfinite(coordinates).all()
    assert len(np.unique(coordinates, axis=0)) == 6


def test_outliers_are_unclustered_and_counted_as_noise(spark):
    blobs = (
        np.random.default_rng(2).normal(scale=0.2, size=(200, 2))
        + [[-3, -3], [3, 3]] * 100
    )
    x, y = np.vstack([blobs.clip([-3.4, -3.4], [3.4, 3.4]), [[0, 9]]]).T
    layout = create_local_dataframe(
        spark, "id string, x double, y double", list(map(name, range(201))), x, y
    )
    grouped = map_summaries.find_dense_groups(layout)
    groups = [row.group for row in grouped.orderBy("id").collect()]
    assert groups[0] != groups[1]
    assert groups == groups[:2] * 100 + [None]
    summary = map_summaries.describe_groups(
        grouped, layout.selectExpr("id", "'a' AS n"), ["n"]
    )
    expected = [
        (name(0), "a", 100),
        (name(1), "a", 100),
        (None, map_summaries.NOISE_GROUP_NAME, 1),
    ]
    assert_rows_equal(summary.select("cluster", "name", "n_points"), expected)


def test_tile_pyramid_aggregates_points_at_every_zoom_level(spark):
    points = spark.createDataFrame(
        [
            ("a", "lung", -4.0, 0.0),
            ("b", "liver", -3.0, 1.0),
            ("c", "lung", -1.0, 2.0),
            ("d", None, 4.0, 5.0),
        ],
        "id string, label string, x double, y double",
    )
    expected = [
        (0, 0, 0, 4, -1.0, 2.0, "lung", 0.5, "a"),
        (1, 0, 0, 3, -8 / 3, 1.0, "lung", 2 / 3, "a"),
        (1, 1, 1, 1, 4.0, 5.0, None, 1.0, "d"),
        (2, 0, 0, 2, -3.5, 0.5, "liver", 0.5, "b"),
        (2, 1, 1, 1, -1.0, 2.0, "lung", 1.0, "c"),
        (2, 3, 2, 1, 4.0, 5.0, None, 1.0, "d"),
    ]
    assert_rows_equal(build_tile_pyramid(points, max_zoom=2), expected)
