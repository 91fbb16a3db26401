"""Approximate cosine nearest neighbor search using Gaussian random projections (Sun et al., 2014).

Gaussian projections are 2-stable: over m of them, a pair's squared distance is its true squared
distance times a chi-square variable with m degrees of freedom. A query reads its projected
neighbors from a kd-tree, nearest first, and verifies them against the full vectors. It stops at the
projected distance that a vector better than its k-th best would exceed only with probability
1 - confidence. Each true neighbor is therefore found with at least that confidence, on any data.

The tree's upper levels partition the space into *cells*, which Spark distributes across the
cluster, and each task builds the lower levels locally. A query searches its home cell first, then
only the cells within its search radius. On clustered vectors this prunes most cells. On
unstructured vectors it prunes almost none, and the cost approaches that of an exact search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from countscape.functions.distributions import chi_square_quantile
from countscape.llm import corpus
from countscape.llm.kd_tree import KdTree, PointIndex
from countscape.session import materialize

CONFIDENCE = 0.98
VERIFY_BATCH_SIZE = 512
SAMPLED_ROWS_PER_CELL = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. `n_projections` is the projected dimension m.

    A task holds about `block_rows` vectors and as many queries at once. The cells are fitted on at
    most `sample_rows` vectors, but every vector is indexed.
    """

    n_projections: int = 12
    block_rows: int = 4096
    sample_rows: int = 262_144
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `vectors` (vec_id, embedding, cell) with their partitioning tree and settings."""

    vectors: DataFrame
    tree: KdTree
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Build an index from (vec_id, embedding) rows.

        A row is skipped if its id is null, or its vector is null, empty, zero or contains a null or
        non-finite value. Shorter vectors are treated as zero-padded.
        """

        @arrow_udf("array<double>")
        def project_embeddings(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                list(_project(_to_unit_vectors(embeddings), settings)),
                pa.list_(pa.float64()),
            )

        valid_vectors = _filter_valid_vectors(vectors)
        candidates = valid_vectors.select(
            "vec_id", project_embeddings("embedding").alias("point")
        )
        sample = corpus.bounded_sample(
            candidates, "vec_id", settings.sample_rows
        ).toArrow()
        points = (
            pc.list_flatten(sample["point"])
            .to_numpy()
            .reshape(-1, settings.n_projections)
        )
        n_cells = min(
            vectors.count() / settings.block_rows, len(points) / SAMPLED_ROWS_PER_CELL
        )
        tree = KdTree.fit(points, math.ceil(math.log2(max(n_cells, 1))))
        indexed, _ = materialize(
            valid_vectors.withColumn("cell", _assign_cell("embedding", tree, settings))
        )
        return cls(indexed, tree, settings)

    def search(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return each query's approximate top `k`: query_id, 1-based rank, vec_id, cosine `score`.

        Queries are (vec_id, embedding) rows, validated as in `build`, and never match their own id.
        Ties go to the smaller vec_id. A duplicate vec_id is returned once, with its best score; a
        duplicate query id is searched once, with the vector that sorts first.
        """
        if k < 1:
            raise ValueError("k must be positive")
        tree, settings = self.tree, self.settings
        quantile = chi_square_quantile(confidence, settings.n_projections)

        @arrow_udf("array<bigint>")
        def find_cells_in_radius(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            points = _project(_to_unit_vectors(embeddings), settings)
            radii_sq = _squared_search_radius(min_scores.to_numpy(), quantile)
            return pa.array(
                list(map(tree.leaves_within, points, radii_sq)), pa.list_(pa.int64())
            )

        distinct = (
            _filter_valid_vectors(queries).groupBy("vec_id").agg(F.min("embedding"))
        )
        query_df = distinct.toDF("query_id", "query")
        query_df, _ = materialize(
            query_df.withColumn("home", _assign_cell("query", tree, settings))
        )
        home_probes = query_df.withColumns(
            {"floor": lit(-math.inf), "cells": array("home")}
        )
        vectors, _ = materialize(_prune_duplicate_vectors(self.vectors, k))
        home_top_k, _ = materialize(
            _select_top_k(self._search_cells(vectors, home_probes, k, quantile), k)
        )

        kth_scores = home_top_k.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        other_probes = query_df.join(kth_scores, "query_id", "left").fillna(
            {"floor": -math.inf}
        )
        other_cells = array_remove(find_cells_in_radius("query", "floor"), col("home"))
        other_probes, _ = materialize(other_probes.withColumn("cells", other_cells))
        return _select_top_k(
            self._search_cells(vectors, other_probes, k, quantile).union(
                home_top_k.drop("rank")
            ),
            k,
        )

    def _search_cells(
        self, vectors: DataFrame, queries: DataFrame, k: int, quantile: float
    ) -> DataFrame:
        """Find each query's best matches in each of its `cells`, scoring at least its `floor`.

        To handle skew, a cell's vectors are split into parts and its queries into blocks, with one
        cogroup per (part, block) pair. Even a third of all vectors or queries can share one cell.
        """
        settings = self.settings
        probes = queries.select(
            "query_id", "query", "floor", explode("cells").alias("cell")
        )

        def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(count("*") / settings.block_rows).alias(count_col)
            )

        def hash_bucket(key_col: str, count_col: str) -> Column:
            return pmod(xxhash64(key_col), col(count_col))

        def explode_buckets(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        # Small enough to broadcast: one row per cell, and fewer cells than sampled vectors.
        grid, _ = materialize(
            count_buckets(vectors, "n_parts").join(
                count_buckets(probes, "n_blocks"), "cell"
            )
        )

        def assign_tiles(df: DataFrame, part: Column, block: Column) -> DataFrame:
            joined = df.join(broadcast(grid), "cell")
            return joined.select(*df.columns, part.alias("part"), block.alias("block"))

        parts = assign_tiles(
            vectors, hash_bucket("vec_id", "n_parts"), explode_buckets("n_blocks")
        )
        blocks = assign_tiles(
            probes, explode_buckets("n_parts"), hash_bucket("query_id", "n_blocks")
        )

        def search_group(part: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(part, block, k, quantile, settings)

        tile_keys = ["cell", "part", "block"]
        cogrouped = parts.groupBy(*tile_keys).cogroup(blocks.groupBy(*tile_keys))
        return cogrouped.applyInArrow(
            search_group, "query_id bigint, vec_id bigint, score double"
        )


class Query(NamedTuple):
    """A task-local query with its unit vector, projected point and minimum score."""

    id: int
    unit: np.ndarray
    point: np.ndarray
    floor: float


def search_top_k(
    query: Query,
    index: PointIndex,
    ids: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
    quantile: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of a query's top `k` vectors, given the chi-square `quantile`."""
    top_ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    min_score = query.floor
    radius_sq = _squared_search_radius(query.floor, quantile)
    for rows, distances, lower_bound in index.nearest_first(query.point):
        for start in range(0, len(rows), VERIFY_BATCH_SIZE):
            stop = min(
                start + VERIFY_BATCH_SIZE, distances.searchsorted(radius_sq, "right")
            )
            if stop <= start:
                return top_ids, scores
            # Unlike a matrix product, einsum gives identical vectors exactly equal scores.
            cosines = np.einsum(
                "ij,j->i", unit_vectors.take(rows[start:stop], axis=0), query.unit
            )
            candidates = ids[rows[start:stop]]
            is_match = (cosines >= min_score) & (candidates != query.id)
            if is_match.any():
                top_ids = np.append(top_ids, candidates[is_match])
                scores = np.append(scores, cosines[is_match])
                order = np.lexsort((top_ids, -scores))[:k]
                top_ids, scores = top_ids[order], scores[order]
                min_score = scores[-1] if len(top_ids) == k else min_score
                radius_sq = _squared_search_radius(min_score, quantile)
        if lower_bound > radius_sq:
            break
    return top_ids, scores


def _search_tile(
    part: pa.Table, block: pa.Table, k: int, quantile: float, settings: IndexSettings
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(part) and len(block):
        part = part.sort_by("vec_id")
        ids = part["vec_id"].to_numpy()
        unit_vectors = _to_unit_vectors(part["embedding"])
        is_distinct = np.append(
            True,
            (ids[1:] != ids[:-1]) | (unit_vectors[1:] != unit_vectors[:-1]).any(axis=1),
        )
        ids = ids[is_distinct]
        unit_vectors = unit_vectors[is_distinct]
        index = PointIndex(_project(unit_vectors, settings))
        query_vectors = _to_unit_vectors(block["query"])
        query_arrays = _pad_or_truncate(query_vectors, unit_vectors.shape[1]), _project(
            query_vectors, settings
        )
        for query in map(
            Query,
            block["query_id"].to_numpy(),
            *query_arrays,
            block["floor"].to_numpy(),
        ):
            top_ids, scores = search_top_k(query, index, ids, unit_vectors, k, quantile)
            results.append((np.full(len(top_ids), query.id), top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _squared_search_radius(
    min_score: np.ndarray | float, quantile: float
) -> np.ndarray | float:
    """Return the squared projected distance at which a search stops, with a rounding tolerance."""
    return quantile * (2 - 2 * min_score + 1e-12)


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids among identical vectors, as no others can reach the top `k`.

    Any other duplicate loses the tie to k of those, even if one is the query itself. Spark applies
    the limit within each task before the shuffle, so no task receives a whole group of duplicates.
    """
    # Spark sorts a 128-bit digest far faster than the embedding array itself.
    digest = (xxhash64(lit(seed), "embedding") for seed in range(2))
    duplicate_rank = dense_rank().over(Window.partitionBy(*digest).orderBy("vec_id"))
    return (
        vectors.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    non_null = vectors.select(col("vec_id").cast("bigint"), "embedding").dropna()
    return non_null.filter(is_finite & is_nonzero)


def _assign_cell(column: str, tree: KdTree, settings: IndexSettings) -> Column:
    @arrow_udf("bigint")
    def find_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_project(_to_unit_vectors(embeddings), settings)))

    return find_cell(column)


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a matrix of zero-padded, L2-normalized rows."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], [(0, 0), (0, max(0, width - matrix.shape[1]))])


def _project(unit_vectors: np.ndarray, settings: IndexSettings) -> np.ndarray:
    """Apply the seeded Gaussian projection. A dimension's weights do not depend on input width."""
    shape = unit_vectors.shape[1], settings.n_projections
    return unit_vectors @ np.random.default_rng(settings.seed).standard_normal(shape)
