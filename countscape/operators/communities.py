"""Community detection with a block-partitioned Louvain method (Blondel et al., 2008).

At each level, a task takes one block of similar samples and moves each node to the neighboring
community with the largest gain in global modularity. Spark then contracts every community to one
node. The contracted graph is smaller, so each block covers more of it. This repeats until nothing
merges. Ids are mapped to integers in sort order to reduce shuffle size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, struct, when

from countscape.operators.components import label_local_components
from countscape.operators.joins import join_lookup
from countscape.operators.neighbor_graph import both_directions
from countscape.operators.ordering import with_position
from countscape.operators.space_index import SpaceIndex, balanced_block_rows
from countscape.session import checkpoint, checkpoint_with_metrics, materialize

EDGES_PER_BLOCK = 250_000

# Modularity gains below this threshold are floating-point noise.
MIN_GAIN = 1e-15


def find_communities(
    index: SpaceIndex,
    edges: DataFrame,
    seed: int = 0,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Assign each indexed id to a connected `community`, labeled by its smallest member id."""
    n_points = index.points.count
    slots = checkpoint(index.points.frame.select("id", index.slot().alias("slot")))
    numbered, _ = materialize(
        with_position(slots, ["id"]).select("id", "position", "slot")
    )
    nodes, _ = materialize(_initialize_nodes(index, numbered))
    arcs = _initialize_arcs(checkpoint(edges), nodes)
    arcs, total_strength = checkpoint_with_metrics(arcs, F.sum("strength"))
    levels: list[DataFrame] = []
    block_size = balanced_block_rows(n_points)
    is_shifted = False
    while total_strength:
        # Shift by half a block so that nodes separated by a block boundary can merge.
        offset = is_shifted * block_size // 2
        n_blocks = math.ceil((n_points + offset) / block_size)
        blocks = _partition_arcs(arcs, block_size, offset).repartitionById(
            n_blocks, "block"
        )
        moves, n_moves = materialize(_move_nodes(blocks, total_strength, seed))
        if n_moves:
            levels.append(moves.select("id", "community"))
        elif is_shifted or n_blocks == 1:
            break
        arcs, n_arcs = materialize(_contract_graph(arcs, moves))
        block_size = math.ceil(n_points / math.ceil(n_arcs / edges_per_block))
        is_shifted = not n_moves and block_size < n_points

    # Resolve levels top-down, so the rows per join key are bounded by one block's node count.
    merged = (
        levels.pop() if levels else numbered.select("position", "position").limit(0)
    )
    for moves in reversed(levels):
        merged, _ = materialize(_update_memberships(moves, merged).union(merged))
    labels = numbered.select("position", "id").toDF("community", "name")
    members = join_lookup(_update_memberships(nodes, merged), labels, "community")
    return members.select("id", col("name").alias("community"))


def _initialize_nodes(index: SpaceIndex, numbered: DataFrame) -> DataFrame:
    """Return each id's initial `community` and that community's `slot`.

    Duplicates of a sample start in the same community, because they all link to the same few
    copies, which most blocks would not contain.
    """
    representatives = numbered.toDF("original", "community", "slot")
    return join_lookup(index.points.originals(), representatives, "original").drop(
        "original"
    )


def _initialize_arcs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Convert edges between ids to arcs between their initial communities, in both directions."""
    lookup = nodes.select("id", struct("community", "slot"))
    for id_col in ("id_a", "id_b"):
        joined = join_lookup(edges, lookup.toDF(id_col, "node"), id_col)
        edges = joined.drop(id_col).withColumnRenamed("node", id_col)
    keys = ["id", "slot", "other_id", "other_slot"]
    arcs = (
        both_directions(edges)
        .select("id.*", "other_id.*", "strength")
        .toDF(*keys, "strength")
    )
    return arcs.groupBy(*keys).agg(F.sum("strength").alias("strength"))


def _partition_arcs(arcs: DataFrame, block_size: int, offset: int) -> DataFrame:
    """Assign arcs a `block`, summing cross-block arcs to one row per node to keep its degree."""
    block, other_block = (
        floor((col(c) + offset) / block_size) for c in ("slot", "other_slot")
    )
    local_neighbor = when(block == other_block, col("other_id")).alias("other_id")
    return arcs.groupBy(
        block.cast("int").alias("block"), "id", "slot", local_neighbor
    ).agg(F.sum("strength").alias("strength"))


def _move_nodes(blocks: DataFrame, total_strength: float, seed: int) -> DataFrame:
    """Return the nodes that move to a smaller id's community, with that id and its slot."""

    def optimize_block(arcs: pa.Table) -> pa.Table:
        arcs = arcs.sort_by([("id", "ascending"), ("other_id", "ascending")])
        ids = arcs["id"].unique()
        src = pc.index_in(arcs["id"], ids).to_numpy().astype(np.int64)
        dst = pc.index_in(arcs["other_id"], ids).fill_null(-1).to_numpy()
        strengths = arcs["strength"].to_numpy() / total_strength
        degrees = np.bincount(src, strengths)
        slots = np.empty(len(ids), np.int64)
        slots[src] = arcs["slot"].to_numpy()

        is_local = (dst >= 0) & (dst != src)
        src, dst = src[is_local], dst[is_local]
        labels = _optimize_modularity(src, dst, strengths[is_local], degrees, seed)
        # Moving a node can disconnect its old community, so split into connected components.
        is_internal = labels[src] == labels[dst]
        roots = label_local_components(len(ids), src[is_internal], dst[is_internal])
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        targets = roots[moved]
        return pa.table(
            {
                "id": ids.take(moved),
                "community": ids.take(targets),
                "slot": slots[targets],
            }
        )

    return blocks.groupBy("block").applyInArrow(
        optimize_block, "id bigint, community bigint, slot bigint"
    )


def _optimize_modularity(
    src: np.ndarray,
    dst: np.ndarray,
    strengths: np.ndarray,
    degrees: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Move nodes until no move improves modularity, and return their community labels.

    Strengths and degrees are fractions of the graph's total. Half of the candidate moves are tried
    at once. Simultaneous moves can conflict, so the batch is halved until modularity increases,
    which is guaranteed for a single move.
    """
    rng, labels = np.random.default_rng(seed), np.arange(len(degrees))

    def compute_gain(proposed: np.ndarray) -> float:
        internal_delta = (proposed[src] == proposed[dst]).astype(int) - (
            labels[src] == labels[dst]
        )
        before, after = (
            np.bincount(x, degrees, len(degrees)) for x in (labels, proposed)
        )
        return strengths @ internal_delta - (after - before) @ (after + before)

    while True:
        nodes, targets = _find_best_moves(src, dst, strengths, degrees, labels)
        if len(nodes) == 0:
            return labels
        selected = rng.permutation(len(nodes))
        while True:
            selected, proposed = selected[: math.ceil(len(selected) / 2)], labels.copy()
            proposed[nodes[selected]] = targets[selected]
            if len(selected) == 1 or compute_gain(proposed) > MIN_GAIN:
                break
        labels = proposed


def _find_best_moves(
    src: np.ndarray,
    dst: np.ndarray,
    strengths: np.ndarray,
    degrees: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes whose individual move improves modularity, and the best target for each."""
    n_nodes = len(degrees)
    community_degrees = np.bincount(labels, degrees, n_nodes)
    is_internal = labels[src] == labels[dst]
    internal_strengths = np.bincount(src[is_internal], strengths[is_internal], n_nodes)
    baseline = internal_strengths - degrees * (community_degrees[labels] - degrees)

    pairs, pair_index = np.unique(
        (src * n_nodes + labels[dst])[~is_internal], return_inverse=True
    )
    nodes, targets = np.divmod(pairs, n_nodes)
    target_strengths = np.bincount(pair_index, strengths[~is_internal], len(pairs))
    gains = (
        target_strengths - degrees[nodes] * community_degrees[targets] - baseline[nodes]
    )
    candidates = np.flatnonzero(gains > MIN_GAIN)
    ranked = candidates[np.argsort(-gains[candidates], kind="stable")]
    nodes_to_move, first_index = np.unique(nodes[ranked], return_index=True)
    return nodes_to_move, targets[ranked[first_index]]


def _contract_graph(arcs: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply `moves` and aggregate the arcs between the resulting communities."""
    keys = ["id", "slot", "other_id", "other_slot"]
    for id_col, slot_col in (keys[:2], keys[2:]):
        arcs = join_lookup(
            arcs, moves.toDF(id_col, f"new_{id_col}", f"new_{slot_col}"), id_col, "left"
        )
    contracted = arcs.groupBy(
        *(coalesce(f"new_{name}", name).alias(name) for name in keys)
    )
    return contracted.agg(F.sum("strength").alias("strength"))


def _update_memberships(members: DataFrame, later_moves: DataFrame) -> DataFrame:
    """Remap each member's community through `later_moves`, keeping it if it did not move."""
    joined = members.join(later_moves.toDF("community", "final"), "community", "left")
    return joined.select("id", coalesce("final", "community").alias("community"))
