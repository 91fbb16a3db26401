"""Spectral embedding of a weighted graph (Laplacian eigenmaps; Belkin and Niyogi, 2003).

The coordinates are the leading eigenvectors of the graph's random-walk matrix. Samples form many
weakly connected clusters, so many eigenvalues lie near 1 and plain power iteration would need
thousands of steps. Instead, a block of vectors is filtered by a Chebyshev polynomial of the matrix,
one shuffle per degree, and then rotated to the Ritz vectors of the subspace that it spans.

The graph is split into partitions of similar samples. A node's values are sent once to each
partition that needs them, rather than once per edge.

Each connected component gets its own rotation. The leading eigenvectors of the whole graph would
only separate the components, collapsing each one to a single point.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from countscape.functions.vectors import to_list_array, to_matrix
from countscape.operators.components import connected_components
from countscape.operators.joins import join_lookup
from countscape.operators.layout import MAP_RADIUS
from countscape.operators.neighbor_graph import both_directions
from countscape.operators.points import sum_arrays
from countscape.operators.space_index import SpaceIndex, balanced_block_rows
from countscape.session import checkpoint, checkpoint_with_metrics, materialize

BLOCK_WIDTH = 24
FILTER_DEGREE = 8
MAX_CYCLES = 500
ARCS_PER_SALT = 100_000
MAX_PART_ROWS = 32 * 1024

# A task holds a whole partition in memory, so cap the arcs that it stores for each node it owns.
MAX_HOME_ARCS = 1000

# The filter damps the eigenvalues below its cutoff. Later cutoffs come from the Ritz values.
FIRST_CUTOFF = 0.8
MAX_CUTOFF = 0.98


def compute_spectral_embedding(
    index: SpaceIndex,
    edges: DataFrame,
    tolerance: float = 2e-3,
    max_cycles: int = MAX_CYCLES,
    arcs_per_salt: int = ARCS_PER_SALT,
) -> DataFrame:
    """Return (id, x, y) per indexed point from the graph's two leading non-constant eigenvectors.

    A connected graph extends to 10 on each axis. Components are scaled by their relative size and
    positioned along the profiles' principal axes. `tolerance` bounds the eigenvector residuals;
    raises `ArithmeticError` if they do not converge within `max_cycles`.
    """
    edges = checkpoint(edges)
    initial_block, _ = materialize(
        connected_components(_initialize_block(index), edges)
    )
    walk, _ = materialize(
        _partition_adjacency(edges, initial_block, min(arcs_per_salt, MAX_HOME_ARCS))
    )
    routing_table = walk.filter("part = home").select("id", "listeners")
    block = initial_block.join(routing_table, "id").withColumn(
        "cutoff", lit(FIRST_CUTOFF)
    )
    for _ in range(max_cycles):
        filtered, _ = materialize(_apply_polynomial_filter(walk, block))
        rotations, residual = checkpoint_with_metrics(
            _compute_ritz_rotations(filtered), F.max("residual")
        )
        rotated = arrow_udf(_rotate, "array<double>")("terms", "rotation").alias(
            "vectors"
        )
        with_rotations = join_lookup(filtered, rotations, "component")
        block, _ = materialize(
            with_rotations.select("id", "listeners", "cutoff", rotated)
        )
        if (residual or 0.0) <= tolerance:
            return _arrange_components(initial_block, block, index.points.count)
    raise ArithmeticError(
        f"the spectral coordinates did not settle in {max_cycles} cycles"
    )


def _partition_adjacency(
    edges: DataFrame, points: DataFrame, max_arcs: int
) -> DataFrame:
    """Build adjacency lists per `part` and id: neighbors in `others`, arc weights in `strengths`.

    Every node with an edge has a row in its `home` partition. A few hubs can be adjacent to a third
    of all points, so to limit skew, a node with over `max_arcs` stores its arcs in the partitions
    of its lower-degree neighbors. `listeners` lists the partitions that need a node's values.
    """
    arcs = both_directions(edges)
    n_arcs = count("*").alias("n_arcs")
    degrees = arcs.groupBy("id").agg(F.sum("strength").alias("degree"), n_arcs)
    nodes, _ = materialize(degrees.join(points.select("id", "home", "component"), "id"))
    hubs, n_hubs = materialize(
        nodes.filter(col("n_arcs") > max_arcs).select("id", "n_arcs")
    )
    owner_id = col("id")
    if n_hubs:
        arcs = join_lookup(arcs, hubs, "id", "left")
        arcs = join_lookup(
            arcs, hubs.toDF("other_id", "n_far_arcs"), "other_id", "left"
        )
        has_more_arcs = col("n_arcs") > coalesce("n_far_arcs", lit(0))
        owner_id = when(has_more_arcs, col("other_id")).otherwise(owner_id)
    self_loops = nodes.select("id", "id", "id", lit(0.0))
    adjacency, _ = materialize(
        arcs.select(owner_id.alias("keeper"), "id", "other_id", "strength")
        .union(self_loops)
        .join(nodes.select("id", "home").toDF("keeper", "part"), "keeper")
        .groupBy("keeper", "part", "id")
        .agg(collect_list(struct("other_id", "strength")).alias("arcs"))
        .repartition("part")
        .groupBy("part", "id")
        .agg(sort_array(flatten(collect_list("arcs"))).alias("arcs"))
        .selectExpr(
            "part", "id", "arcs.other_id AS others", "arcs.strength AS strengths"
        )
    )
    dependencies = adjacency.select("part", explode("others").alias("id")).distinct()
    routing_table = dependencies.groupBy("id").agg(
        collect_list("part").alias("listeners")
    )
    return adjacency.join(nodes.drop("n_arcs").join(routing_table, "id"), "id")


def _initialize_block(index: SpaceIndex) -> DataFrame:
    """Return each id's `home` partition, with jittered principal coordinates as a warm start."""
    projected = index.main_coordinates(BLOCK_WIDTH, 1.0)
    jittered = transform(projected, lambda value, i: value + F.hash("id", i) / 2.0**38)
    partition_id = floor(
        index.slot() / balanced_block_rows(index.points.count, MAX_PART_ROWS)
    ).cast("int")
    return index.points.frame.select(
        "id", partition_id.alias("home"), jittered.alias("vectors")
    )


def _apply_polynomial_filter(walk: DataFrame, block: DataFrame) -> DataFrame:
    """Return each id's `degree` and `terms`: 1, the filtered vectors, and their next walk step."""

    def apply_per_partition(
        step_fn: Callable, values: DataFrame, schema: str
    ) -> DataFrame:
        replicas = values.select(
            explode("listeners").alias("part"), "id", "cutoff", "vectors"
        )
        # Every step groups `walk` by the same key, so Spark shuffles it only once.
        return (
            walk.groupBy("part")
            .cogroup(replicas.groupBy("part"))
            .applyInArrow(step_fn, schema)
        )

    common_fields = "id string, listeners array<int>"
    for root in np.polynomial.chebyshev.chebpts1(FILTER_DEGREE).tolist():
        step_fn = partial(_apply_filter_factor, (root + 1) / 2)
        block = apply_per_partition(
            step_fn, block, f"{common_fields}, cutoff double, vectors array<double>"
        )
    schema = f"{common_fields}, home int, component string, degree double, terms array<double>"
    return (
        apply_per_partition(_apply_final_step, block, schema)
        .groupBy("home")
        .applyInArrow(_merge_partial_terms, schema)
    )


def _apply_filter_factor(share: float, walk: pa.Table, values: pa.Table) -> pa.Table:
    """Apply the filter factor whose root is a fraction `share` of the way from -1 to the cutoff."""
    current, propagated, cutoffs = _apply_walk_step(walk, values)
    vectors = to_list_array(propagated - (share * (cutoffs[:, None] + 1) - 1) * current)
    rows = walk.select(["id", "listeners"]).append_column("cutoff", [cutoffs])
    return rows.append_column("vectors", vectors)


def _apply_final_step(walk: pa.Table, values: pa.Table) -> pa.Table:
    current, propagated, _ = _apply_walk_step(walk, values)
    terms = to_list_array(
        np.column_stack([_is_home_partition(walk), current, propagated])
    )
    rows = walk.select(["id", "listeners", "home", "component", "degree"])
    return rows.append_column("terms", terms)


def _apply_walk_step(
    walk: pa.Table, values: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each partition row's partial vectors before and after one step, and its cutoff."""
    ids, first_rows, columns = _sum_partials_by_id(values, "vectors")
    neighbors = walk["others"].combine_chunks()
    rows = neighbors.value_parent_indices().to_numpy()
    sources = pc.index_in(neighbors.flatten(), ids).to_numpy()
    transition_probs = (
        pc.list_flatten(walk["strengths"]).to_numpy() / walk["degree"].to_numpy()[rows]
    )
    propagated = np.column_stack(
        [np.bincount(rows, transition_probs * column[sources]) for column in columns]
    )
    current = columns[
        :, pc.index_in(walk["id"], ids).fill_null(0).to_numpy()
    ] * _is_home_partition(walk)
    # The cutoff is constant within a component, so it can be read from any neighbor.
    any_source = sources[np.searchsorted(rows, np.arange(len(walk)))]
    return current.T, propagated, values["cutoff"].to_numpy()[first_rows[any_source]]


def _is_home_partition(walk: pa.Table) -> np.ndarray:
    return walk["part"].to_numpy() == walk["home"].to_numpy()


def _merge_partial_terms(shares: pa.Table) -> pa.Table:
    _, first_rows, columns = _sum_partials_by_id(shares, "terms")
    return (
        shares.drop_columns("terms")
        .take(first_rows)
        .append_column("terms", to_list_array(columns.T))
    )


def _sum_partials_by_id(
    shares: pa.Table, column_name: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct ids, their first row indices and their array sums, one column per id."""
    ids = shares["id"].combine_chunks().dictionary_encode()
    id_codes = ids.indices.to_numpy()
    sums = np.array(
        [np.bincount(id_codes, column) for column in to_matrix(shares[column_name]).T]
    )
    return ids.dictionary, np.unique(id_codes, return_index=True)[1], sums


def _compute_ritz_rotations(filtered: DataFrame) -> DataFrame:
    """Return each component's `rotation` to its Ritz vectors, `residual` and next `cutoff`."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = defaultdict(float)
        for batch in batches:
            terms = to_matrix(batch["terms"])
            degrees = batch["degree"].to_numpy()
            indexed = pa.table(
                {"component": batch["component"], "row": np.arange(len(batch))}
            )
            for group in (
                indexed.group_by("component").aggregate([("row", "list")]).to_pylist()
            ):
                rows = group["row_list"]
                moments[group["component"]] += (terms[rows].T * degrees[rows]) @ terms[
                    rows
                ]
        for component, total in moments.items():
            values = to_list_array(total.reshape(1, -1))
            yield pa.record_batch({"component": [component], "values": values})

    @arrow_udf("rotation array<double>, residual double, cutoff double")
    def solve(moments: pa.Array) -> pa.Array:
        gram_matrices = to_matrix(moments).reshape(
            len(moments), 1 + 2 * BLOCK_WIDTH, -1
        )
        return pa.array([_rayleigh_ritz(gram) for gram in gram_matrices])

    partials = filtered.mapInArrow(
        accumulate_moments, "component string, values array<double>"
    )
    moments = sum_arrays(partials, filtered.rdd.getNumPartitions())
    return moments.withColumn("best", solve("values")).select("component", "best.*")


def _rayleigh_ritz(moments: np.ndarray) -> dict[str, object]:
    """Solve for the non-constant Ritz vectors, given the terms' degree-weighted Gram matrix."""
    current = slice(0, BLOCK_WIDTH)
    propagated = slice(BLOCK_WIDTH, None)
    moments = moments / moments[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variances, directions = np.linalg.eigh(covariance[current, current])
    is_independent = variances > 1e-11 * np.trace(moments[1:, 1:])
    whitening = directions[:, is_independent] / np.sqrt(variances[is_independent])
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening.T @ covariance[current, propagated] @ whitening
    )
    eigenvalues = eigenvalues[::-1]
    rotation = whitening @ eigenvectors[:, ::-1]
    propagated_sq_norms = np.diag(
        rotation.T @ covariance[propagated, propagated] @ rotation
    )
    affine_rotation = np.vstack([-means[current] @ rotation, rotation])
    return {
        "rotation": np.pad(
            affine_rotation, [(0, 0), (0, BLOCK_WIDTH - len(eigenvalues))]
        ).ravel(),
        "residual": np.sqrt(np.abs(propagated_sq_norms - eigenvalues**2))[:2].max(
            initial=0.0
        ),
        "cutoff": max(0.0, eigenvalues.min(initial=MAX_CUTOFF)),
    }


def _rotate(terms: pa.Array, rotations: pa.Array) -> pa.Array:
    matrices = to_matrix(rotations).reshape(
        len(rotations), 1 + BLOCK_WIDTH, BLOCK_WIDTH
    )
    return to_list_array(
        np.einsum("ij,ijk->ik", to_matrix(terms)[:, : 1 + BLOCK_WIDTH], matrices)
    )


def _arrange_components(
    initial_block: DataFrame, block: DataFrame, n_points: int
) -> DataFrame:
    def get_xy_columns(prefix: str) -> list[Column]:
        return [
            col("vectors")[i].alias(f"{prefix}{axis}") for i, axis in enumerate("xy")
        ]

    def compute_coordinate(axis: str) -> Column:
        normalized = coalesce(try_divide(axis, f"extreme_{axis}"), lit(0.0))
        size_fraction = col("n_members") / n_points
        position = (1 - size_fraction) * col(
            f"center_{axis}"
        ) + size_fraction * normalized
        return F.round(MAP_RADIUS * position, 6).alias(axis)

    members = initial_block.select("id", "component", *get_xy_columns("main_"))
    points = checkpoint(
        members.join(block.select("id", *get_xy_columns("")), "id", "left")
    )
    components = points.groupBy("component").agg(
        count("*").alias("n_members"),
        *(avg(f"main_{axis}").alias(f"center_{axis}") for axis in "xy"),
        *(max_by(axis, F.abs(axis)).alias(f"extreme_{axis}") for axis in "xy"),
    )
    return join_lookup(points, components, "component").select(
        "id", compute_coordinate("x"), compute_coordinate("y")
    )
