"""Connected components of an edge table.

Two steps alternate until every component is a star rooted at its smallest id, following Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). Their small-star step is replaced by a
stronger one: each task merges the connected components of its own partition. The first merge runs
map-side, in the tasks that produce the edges, to avoid shuffling every edge of a dense component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from countscape.operators.joins import join_lookup
from countscape.session import checkpoint, materialize

EDGES_PER_MERGE = 1_000_000


def connected_components(
    ids: DataFrame, edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Add `component` to `ids`: the smallest id reachable through the edges (id_a, id_b)."""
    links = edges.select(
        greatest("id_a", "id_b").alias("id"), least("id_a", "id_b").alias("parent")
    )
    links, n_links = materialize(_merge_local_components(links, edges_per_merge))
    # Coalesce small partitions, since a local merge is more effective with more edges.
    links = links.coalesce(1 + n_links // edges_per_merge)
    while True:
        links, _ = materialize(_merge_local_components(links, edges_per_merge))
        if _is_star_forest(links):
            break
        min_parents = links.groupBy(col("id").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        links = (
            join_lookup(links, min_parents, "parent", "left")
            .select("id", coalesce("above", "parent").alias("parent"))
            .repartition("id")
            .sortWithinPartitions("id")
        )
    component = coalesce("parent", "id").alias("component")
    return ids.join(links.distinct(), "id", "left").select(*ids.columns, component)


def with_group_sizes(members: DataFrame, group_col: str) -> DataFrame:
    """Add `n_members`, the number of rows with the same value of `group_col`."""
    members = checkpoint(members)
    sizes = members.groupBy(group_col).agg(count("*").alias("n_members"))
    return join_lookup(members, sizes, group_col).select(*members.columns, "n_members")


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the component label of nodes 0 to n - 1, given in-memory edges (src, dst)."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_local_components(links: DataFrame, edges_per_merge: int) -> DataFrame:
    def build_stars(edges: pa.Table) -> pa.RecordBatch:
        nodes = (
            pa.chunked_array(edges["id"].chunks + edges["parent"].chunks)
            .unique()
            .sort()
        )
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        roots = label_local_components(len(nodes), src, dst)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            {"id": nodes.take(leaves), "parent": nodes.take(roots[leaves])}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_merge:
                yield build_stars(pa.Table.from_batches(buffer))
                # Carry the last edge into the next merge to connect an id that spans both.
                buffer = [batch.slice(len(batch) - 1)]
        if buffer:
            yield build_stars(pa.Table.from_batches(buffer))

    return links.mapInArrow(merge_partition, links.schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every id has a single parent, treating each parent as its own parent."""
    with_self_loops = links.union(links.select("parent", "parent"))
    conflicts = (
        with_self_loops.groupBy("id")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
    )
    return conflicts.isEmpty()
