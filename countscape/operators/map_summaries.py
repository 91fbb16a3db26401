"""Summaries of an (id, x, y) sample map: label centroids, clusters and neighbor preservation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    size,
    sqrt,
    struct,
    var_pop,
    when,
)

from countscape.functions.clinical_values import is_known
from countscape.operators.components import connected_components
from countscape.operators.joins import join_lookup
from countscape.operators.neighbors import N_NEIGHBORS, nearest_neighbors
from countscape.operators.points import Points
from countscape.operators.space_index import SpaceIndex
from countscape.session import checkpoint

GRID_CELL_SIZE = 0.25
MIN_DENSE_POINTS = 5
NOISE_GROUP_NAME = "stray samples"

# Grid cell ids are encoded as column * _GRID_STRIDE + row.
_GRID_STRIDE = 2**32


def compute_label_centroids(points: DataFrame) -> DataFrame:
    """Compute the point count, centroid and RMS distance to the centroid for each `label`."""
    return points.groupBy("label").agg(
        count("*").alias("n_points"),
        avg("x").alias("center_x"),
        avg("y").alias("center_y"),
        sqrt(var_pop("x") + var_pop("y")).alias("spread"),
    )


def count_preserved_neighbors(
    layout: DataFrame, neighbors: DataFrame, k: int = N_NEIGHBORS
) -> DataFrame:
    """Add `n_kept`: how many of an id's k true neighbors are among its k nearest on the map."""
    map_points = Points.of(layout.select("id", array("x", "y").alias("features")))
    map_neighbors = nearest_neighbors(SpaceIndex.build(map_points), k, decimals=9)
    map_knn, true_knn = (
        df.groupBy("id").agg(collect_list("neighbor_id").alias(name))
        for name, df in (
            ("shown", map_neighbors),
            ("nearest", neighbors.filter(col("rank") <= k)),
        )
    )
    n_preserved = size(array_intersect("shown", "nearest")).alias("n_kept")
    preserved_counts = map_knn.join(true_knn, "id").select("id", n_preserved)
    return layout.join(preserved_counts, "id", "left").fillna({"n_kept": 0})


def find_dense_groups(
    layout: DataFrame,
    cell_size: float = GRID_CELL_SIZE,
    min_points: int = MIN_DENSE_POINTS,
) -> DataFrame:
    """Add `group`: the id of each point's density-based cluster, or null for noise points.

    Uses grid-based DBSCAN to avoid pairwise comparisons. A cell is dense if it and its eight
    neighbors together contain at least `min_points`. Adjacent dense cells form a cluster, which
    also includes the cells bordering them.
    """
    cell_id = floor(col("x") / cell_size) * _GRID_STRIDE + floor(col("y") / cell_size)
    points = layout.withColumn("square", cell_id)
    cells = checkpoint(points.groupBy("square").count())

    offsets = [dx * _GRID_STRIDE + dy for dx, dy in product((-1, 0, 1), repeat=2)]
    neighbor_id = explode(array(*(col("square") + offset for offset in offsets))).alias(
        "id"
    )
    adjacency = checkpoint(
        cells.select("square", neighbor_id).join(cells.toDF("id", "count"), "id")
    )
    dense_cells = checkpoint(
        adjacency.groupBy(col("square").alias("id"))
        .agg(F.sum("count").alias("n_around"))
        .filter(col("n_around") >= min_points)
        .select("id")
    )
    edges = adjacency.join(dense_cells, "id").join(dense_cells.toDF("square"), "square")
    components = connected_components(
        dense_cells, edges.select("id", "square").toDF("id_a", "id_b")
    )
    groups = (
        adjacency.join(components, "id")
        .groupBy("square")
        .agg(F.min("component").alias("group"))
    )
    return join_lookup(points, groups, "square", "left").drop("square")


def describe_groups(
    points: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Summarize the size, centroid, spread and most frequent labels of each `group`.

    For each label column, report the most frequent known value and the fraction of the group's
    samples that have it. `name` concatenates those values, and `cluster` is the group's smallest
    id. Noise points are summarized in one extra row with a null `cluster`, so all points are counted.
    """
    # Wrap the key in a struct for a null-safe join, since noise points have a null group.
    grouped = checkpoint(
        points.withColumn("group", struct(col("group").alias("number")))
    )
    is_noise = col("group.number").isNull()
    group_stats = grouped.groupBy("group").agg(
        F.min("id").alias("cluster"),
        count("*").alias("n_points"),
        avg("x").alias("center_x"),
        avg("y").alias("center_y"),
        sqrt(var_pop("x") + var_pop("y")).alias("spread"),
    )

    def select_top_label(column: str) -> Column:
        sort_key = struct((-col("n_ids")).alias("negated"), "value")
        return F.min(when(col("column") == column, sort_key)).alias(column)

    top_labels = (
        grouped.join(labels, "id")
        .unpivot(["group", "id"], list(columns), "column", "value")
        .filter(is_known(col("value")))
        .groupBy("group", "column", "value")
        .agg(count_distinct("id").alias("n_ids"))
        .groupBy("group")
        .agg(*map(select_top_label, columns))
    )
    values = [col(column)["value"].alias(column) for column in columns]
    shares = [
        (-col(column)["negated"] / col("n_points")).alias(f"{column}_share")
        for column in columns
    ]
    return group_stats.join(top_labels, "group", "left").select(
        when(~is_noise, col("cluster")).alias("cluster"),
        when(is_noise, NOISE_GROUP_NAME)
        .otherwise(concat_ws(" / ", *values))
        .alias("name"),
        "n_points",
        "center_x",
        "center_y",
        "spread",
        *(column for pair in zip(values, shares) for column in pair),
    )
