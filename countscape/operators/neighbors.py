"""Nearest neighbors by Euclidean distance, exact or approximate, and all pairs within a radius.

A point is never its own neighbor, but a duplicate vector with another id is a neighbor at
distance 0. Distances are rounded before ranking and ties are broken by the smaller id, so results
depend neither on row order nor on floating-point noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    isnull,
    percentile,
    posexplode,
    row_number,
)

from countscape.functions.vectors import (
    to_ragged_list_array,
    iter_chunks,
    squared_distances,
    to_matrix,
)
from countscape.operators.cells import TOLERANCE, Cells
from countscape.operators.joins import join_lookup
from countscape.operators.points import Points
from countscape.operators.space_index import SpaceIndex, StoredBlocks
from countscape.session import checkpoint_with_metrics, materialize

N_NEIGHBORS = 15
N_CALIBRATION_QUERIES = 256

# Within a block, this many adjacent points are compared with a query, or pruned, as a unit.
ROWS_PER_CHUNK = 128

_PAIRS_SCHEMA = "id string, neighbor_id string, distance double"
_SEARCH_RESULTS_SCHEMA = """id string, neighbors array<struct<neighbor_id string, distance double>>,
    blocks array<bigint>"""


def nearest_neighbors(
    index: SpaceIndex,
    k: int = N_NEIGHBORS,
    queries: Points | None = None,
    decimals: int = 4,
) -> DataFrame:
    """Return each query's exact k nearest indexed points as (id, neighbor_id, rank, distance).

    `queries` defaults to the indexed points. Each query searches its home block first. Its current
    k-th distance is its search radius (`reach`), which shrinks with each block and prunes most of
    the others. A query is processed in a single task, so only its final k rows are written.
    """
    neighbors_df, _ = search_with_block_visits(
        drop_excess_duplicates(index, k), queries or index.points, k, decimals
    )
    return neighbors_df


def search_with_block_visits(
    index: SpaceIndex, queries: Points, k: int, decimals: int
) -> tuple[DataFrame, DataFrame]:
    """Return the neighbors and each non-home (id, block) that needed a full-vector comparison."""
    search_fn = partial(_nearest_in_blocks, k=k, decimals=decimals)
    results_df, _ = materialize(
        index.explore(queries, search_fn, _SEARCH_RESULTS_SCHEMA)
    )
    ranked_df = results_df.select("id", posexplode("neighbors")).select(
        "id", "col.neighbor_id", (col("pos") + 1).alias("rank"), "col.distance"
    )
    return ranked_df, results_df.select("id", explode("blocks").alias("block"))


def approximate_neighbors(
    index: SpaceIndex,
    k: int = N_NEIGHBORS,
    queries: Points | None = None,
    decimals: int = 4,
    recall: float = 0.95,
) -> DataFrame:
    """Approximate `nearest_neighbors` by probing only the cells of each query's nearest pivots.

    The number of probes needed for the target `recall` is calibrated on a few hundred sampled
    queries. Distances are exact, and a query probes more cells until they contain k other points.
    """
    queries = queries or index.points
    search_index = drop_excess_duplicates(index, k)
    n_probes = _probes_for_recall(
        search_index, queries.sample(N_CALIBRATION_QUERIES, seed=-1), k, recall
    )

    def select_nearest_cells(
        cells: Cells, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sq_dists = np.where(cells.sizes > 0, cells.pivot_squares(vectors), np.inf)
        n_candidates = min(max(n_probes, k + 1), len(cells.pivots))
        order = np.argpartition(sq_dists, range(n_candidates), axis=1)[:, :n_candidates]
        sizes = cells.sizes[order]
        should_probe = (np.arange(n_candidates) < n_probes) | (
            np.cumsum(sizes, axis=1) - sizes <= k
        )
        cell_mask = np.zeros(sq_dists.shape, bool)
        np.put_along_axis(cell_mask, order, should_probe, axis=1)
        return cell_mask, np.full(len(vectors), np.inf)

    find_candidates = partial(_find_block_candidates, k=k, decimals=decimals)
    return _select_top_k(
        search_index.search(
            queries, select_nearest_cells, find_candidates, _PAIRS_SCHEMA
        ),
        k,
    )


def pairs_within(index: SpaceIndex, radius: float) -> DataFrame:
    """Return all pairs of indexed points at most `radius` apart, with id_a < id_b."""
    return _search_radius(index, index.points, radius).filter(col("id_a") < col("id_b"))


def links_within(index: SpaceIndex, radius: float) -> DataFrame:
    """Return a reduced edge list (id_a, id_b) with the same connected components as `pairs_within`.

    Points within the radius of a hub are connected through it. Each gets a single edge and is not
    used as a query, which avoids pairwise comparisons within clusters of near-duplicates. Hubs are
    more than three radii apart, so no pair can span two hubs' clusters and be missed.
    """
    if index.points.count == 0:
        return pairs_within(index, radius).drop("distance")
    broadcast_hubs = index.points.spark.sparkContext.broadcast(
        _select_hubs(index.cells.sample, radius)
    )

    @arrow_udf("bigint")
    def assign_hub(features: pa.Array) -> pa.Array:
        hubs, assignments = broadcast_hubs.value, []
        for chunk in iter_chunks([features], max(hubs.shape)):
            sq_dists = squared_distances(to_matrix(chunk), hubs)
            assignments.append(
                pa.array(sq_dists.argmin(axis=1), mask=sq_dists.min(axis=1) > radius**2)
            )
        return pa.concat_arrays(assignments)

    labeled_df, n_unassigned = checkpoint_with_metrics(
        index.points.frame.withColumn("hub", assign_hub("features")),
        count_if(isnull("hub")),
    )
    members_df = labeled_df.select("id", "hub").dropna()
    star_edges_df = join_lookup(
        members_df, members_df.groupBy("hub").agg(F.min("id").alias("first_id")), "hub"
    )
    unassigned_points = Points(
        labeled_df.filter(isnull("hub")), n_unassigned, index.points.width
    )
    return (
        _search_radius(index, unassigned_points, radius)
        .drop("distance")
        .union(star_edges_df.drop("hub"))
    )


def _search_radius(index: SpaceIndex, queries: Points, radius: float) -> DataFrame:
    def select_cells_in_radius(
        cells: Cells, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return cells.lower_bounds(vectors) <= radius, np.full(
            len(vectors), float(radius)
        )

    find_candidates = partial(_find_block_candidates, k=index.points.count, decimals=12)
    return index.search(
        queries, select_cells_in_radius, find_candidates, _PAIRS_SCHEMA
    ).toDF("id_a", "id_b", "distance")


def _select_hubs(sample: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select sample rows more than three radii apart, by descending neighbor count."""
    distances = np.sqrt(squared_distances(sample, sample))
    hub_indices = []
    for row in np.argsort(-(distances <= radius).sum(axis=1), kind="stable"):
        if (distances[row, hub_indices] > 3 * radius + TOLERANCE).all():
            hub_indices.append(row)
    return sample[hub_indices]


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge the per-block candidates into each query's overall k nearest neighbors."""
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbor_id")
    )
    ranked_df = candidates_df.select(
        "id", "neighbor_id", rank.alias("rank"), "distance"
    )
    return ranked_df.filter(col("rank") <= k)


def _nearest_in_blocks(
    blocks: StoredBlocks, queries: pa.RecordBatch, k: int, decimals: int
) -> pa.RecordBatch:
    """Return each query's k nearest points and the non-home blocks it was compared with."""
    cells = blocks.cells
    block_ids = np.array(blocks.numbers)
    query_ids = queries["id"]
    block_bounds = blocks.lower_bounds(queries["features"])
    sketches = cells.sketch(to_matrix(queries["features"]))
    search_radii = np.full(len(query_ids), np.inf)
    is_home = queries["slot"].to_numpy()[:, None] // blocks.block_rows == block_ids
    visited = np.zeros_like(is_home)
    top_k = pa.table(
        {
            "row": np.empty(0, np.int32),
            "neighbor_id": query_ids[:0],
            "distance": search_radii[:0],
        }
    )

    def search_block(block_idx: int, rows: np.ndarray) -> Iterator[pa.Table]:
        block = blocks.read(block_ids[block_idx]).combine_chunks()
        lower_bounds = _distance_lower_bounds(
            sketches[rows], cells.sketch(to_matrix(block["features"]))
        )
        rows = rows[lower_bounds <= search_radii[rows]]
        visited[rows, block_idx] = True
        queries_with_radii = queries.append_column("reach", pa.array(search_radii))
        query_batches = map(
            queries_with_radii.take,
            iter_chunks([rows], max(len(block), len(cells.center))),
        )
        for candidates in _find_block_candidates(
            cells, block, query_batches, k, decimals
        ):
            yield pa.table(
                [pc.index_in(candidates["id"], query_ids), *candidates.columns[1:]],
                schema=top_k.schema,
            )

    for pass_mask in (is_home, ~is_home):
        for block_idx in np.argsort(block_bounds.mean(axis=0)):
            rows = np.flatnonzero(
                pass_mask[:, block_idx] & (block_bounds[:, block_idx] <= search_radii)
            )
            if len(rows):
                top_k, ranks = _rank_candidates(
                    pa.concat_tables([top_k, *search_block(block_idx, rows)])
                )
                top_k, kth_neighbors = top_k.filter(ranks <= k), top_k.filter(
                    ranks == k
                )
                margin = 10.0**-decimals + TOLERANCE
                search_radii[kth_neighbors["row"].to_numpy()] = (
                    kth_neighbors["distance"].to_numpy() + margin
                )

    neighbors = top_k.drop_columns("row").columns
    neighbors = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in neighbors], ["neighbor_id", "distance"]
    )
    n_neighbors = np.bincount(top_k["row"].to_numpy(), minlength=len(query_ids))
    non_home_visits = visited & ~is_home
    non_home_blocks = to_ragged_list_array(
        block_ids[np.nonzero(non_home_visits)[1]], non_home_visits.sum(axis=1)
    )
    return pa.record_batch(
        {
            "id": query_ids,
            "neighbors": to_ragged_list_array(neighbors, n_neighbors),
            "blocks": non_home_blocks,
        }
    )


def _rank_candidates(candidates: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the candidates sorted nearest first per query `row`, and their 1-based ranks."""
    candidates = candidates.sort_by(
        [(name, "ascending") for name in ("row", "distance", "neighbor_id")]
    )
    rows = candidates["row"].to_numpy()
    return candidates, np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)


def _distance_lower_bounds(
    query_sketches: np.ndarray, block_sketches: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each query's distance to any point in the block."""
    chunks = iter_chunks([query_sketches], len(block_sketches))
    min_sq_dists = np.concatenate(
        [squared_distances(chunk, block_sketches).min(axis=1) for chunk in chunks]
    )
    return np.sqrt(min_sq_dists) - TOLERANCE


def _find_block_candidates(
    cells: Cells,
    block: pa.Table,
    visitors: Iterator[pa.RecordBatch],
    k: int,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """For each query in `visitors`, yield up to k nearest block points within its search radius."""
    ids = block["id"].combine_chunks()
    vectors = to_matrix(block["features"])
    id_ranks = pc.rank(ids).to_numpy()
    sketches = cells.sketch(vectors)
    chunk_starts = np.arange(0, len(ids), ROWS_PER_CHUNK)
    for batch in iter_chunks(visitors, max(vectors.shape)):
        queries = to_matrix(batch["features"])
        search_radii = batch["reach"].to_numpy().copy()
        sketch_sq_dists = squared_distances(cells.sketch(queries), sketches)
        lower_bounds = (
            np.sqrt(np.minimum.reduceat(sketch_sq_dists, chunk_starts, axis=1))
            - TOLERANCE
        )
        # Search the chunk with the smallest lower bound first to shrink the radius for the rest.
        is_closest_chunk = lower_bounds.argmin(axis=1)[:, None] == np.arange(
            len(chunk_starts)
        )
        candidates = []
        for pass_mask in (is_closest_chunk, ~is_closest_chunk):
            for chunk_idx, start in enumerate(chunk_starts):
                rows = np.flatnonzero(
                    pass_mask[:, chunk_idx]
                    & (lower_bounds[:, chunk_idx] <= search_radii)
                )
                sq_dists = squared_distances(
                    queries[rows], vectors[start : start + ROWS_PER_CHUNK]
                )
                search_radii[rows] = np.minimum(
                    search_radii[rows], _knn_radius(sq_dists, k, decimals)
                )
                match_rows, columns = np.nonzero(
                    sq_dists <= search_radii[rows, None] ** 2
                )
                candidates.append(
                    (
                        rows[match_rows],
                        start + columns,
                        np.sqrt(sq_dists[match_rows, columns]),
                    )
                )

        rows, columns, distances = map(np.concatenate, zip(*candidates))
        self_indices = pc.index_in(batch["id"], ids).fill_null(-1).to_numpy()
        distances = distances.round(decimals)
        order = np.lexsort((id_ranks[columns], distances, rows))
        order = order[columns[order] != self_indices[rows[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        output_arrays = [
            batch["id"].take(rows[top_k]),
            ids.take(columns[top_k]),
            distances[top_k],
        ]
        yield pa.record_batch(output_arrays, ["id", "neighbor_id", "distance"])


def _knn_radius(sq_dists: np.ndarray, k: int, decimals: int) -> np.ndarray:
    """Return a radius per row that covers k points besides the query itself, including ties."""
    if sq_dists.shape[1] <= k:
        return np.full(len(sq_dists), np.inf)
    return (
        np.sqrt(np.partition(sq_dists, k, axis=1)[:, k]) + 10.0**-decimals + TOLERANCE
    )


def drop_excess_duplicates(index: SpaceIndex, k: int) -> SpaceIndex:
    """Truncate large groups of identical points to avoid quadratic pairwise comparisons.

    Ties are broken by the smaller id, so only the k + 1 smallest ids in a group can be returned as
    neighbors; search results remain exact.
    """
    if not index.may_hold_many_copies(n_harmless=8 * k):
        return index
    # Spark also applies the limit on `copy` before the shuffle, so no task receives a whole group.
    retained_ids_df, n_retained = materialize(
        index.points.digests()
        .withColumn(
            "copy", row_number().over(Window.partitionBy("digest").orderBy("id"))
        )
        .filter(col("copy") <= k + 1)
        .select("id")
    )
    if n_retained == index.points.count:
        return index
    retained_df = join_lookup(index.points.frame, retained_ids_df, "id", "left_semi")
    retained_points = Points(
        *checkpoint_with_metrics(retained_df, count("*")), index.points.width
    )
    return SpaceIndex.build(
        retained_points, fine=index.cells.margins is None, block_rows=index.block_rows
    )


def _probes_for_recall(
    index: SpaceIndex, query_sample: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the probes needed for `recall` from the sample's exact neighbors, in one scan."""
    if index.points.count == 0 or len(query_sample) == 0:
        return 1
    probe_order = (
        index.cells.pivot_squares(query_sample).argsort(axis=1).argsort(axis=1)
    )
    broadcast_cells = index.shared_cells
    broadcast_sample = index.points.spark.sparkContext.broadcast(
        (query_sample, probe_order)
    )

    def find_sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells, (query_sample, probe_order) = (
            Cells(**broadcast_cells.value),
            broadcast_sample.value,
        )
        for batch in iter_chunks(batches, max(len(query_sample), cells.row_size)):
            vectors = to_matrix(batch["features"])
            sq_dists = squared_distances(query_sample, vectors)
            nearest = np.argpartition(sq_dists, min(k, len(vectors) - 1), axis=1)[
                :, : k + 1
            ]
            query_indices = np.indices(nearest.shape)[0].ravel()
            columns = nearest.ravel()
            probes = probe_order[query_indices, cells.homes(vectors)[columns]] + 1
            yield pa.record_batch(
                {
                    "query": query_indices,
                    "square": sq_dists[query_indices, columns],
                    "probes": probes,
                }
            )

    rank = row_number().over(Window.partitionBy("query").orderBy("square", "probes"))
    required_probes_df = (
        index.points.frame.select("features")
        .mapInArrow(
            find_sample_candidates, "query bigint, square double, probes bigint"
        )
        .withColumn("rank", rank)
        .filter((col("rank") > 1) & (col("rank") <= k + 1))
        .agg(ceil(percentile("probes", recall)))
    )
    return required_probes_df.first()[0] or 1
