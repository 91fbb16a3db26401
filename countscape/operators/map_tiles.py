"""Tile pyramids for browsing sample maps of any size.

Scatter plots do not scale beyond a few hundred thousand points. Instead, a viewer fetches the
visible tiles at one zoom level and renders each from its point count and most frequent label.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from countscape.operators.ordering import with_position
from countscape.session import checkpoint_with_metrics

# Tile indices are 32-bit integers.
MAX_SUPPORTED_ZOOM = 31


class Tile(NamedTuple):
    """A square map tile. Defaults to the root tile, which covers the whole map."""

    zoom: int = 0
    x: int = 0
    y: int = 0

    def ancestor(self, zoom: int) -> Tile:
        """Return the tile that contains this one at a coarser zoom level."""
        return Tile(zoom, self.x >> (self.zoom - zoom), self.y >> (self.zoom - zoom))

    def covers(self, zoom: int) -> Column:
        """Return a predicate for rows within this tile at `zoom`, which must be >= `self.zoom`."""
        scale = 2 ** (zoom - self.zoom)
        in_x_range = col("tile_x").between(self.x * scale, (self.x + 1) * scale - 1)
        in_y_range = col("tile_y").between(self.y * scale, (self.y + 1) * scale - 1)
        return (col("zoom") == zoom) & in_x_range & in_y_range


def build_tile_pyramid(points: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Aggregate (id, label, x, y) rows into non-empty tiles at zoom levels 0 to `max_zoom`.

    At zoom z, the bounding square is divided into 2^z by 2^z tiles. Each tile has a point count, a
    centroid, its most frequent label with that label's share, and an example id to show on hover.
    Points are aggregated once at the finest zoom, then rolled up to the coarser levels.
    """
    return _summarize_tiles(*_scale_to_unit_square(points), 0, max_zoom)


def assign_tiles(points: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Assign each (id, label, x, y) row to its `build_tile_pyramid` tile at every zoom level.

    x and y are scaled to the unit square, and `row_index` numbers the points by id and label.
    """
    points, unit_x, unit_y = _scale_to_unit_square(points)
    scaled = points.select("id", "label", unit_x.alias("x"), unit_y.alias("y"))
    zoom = explode(sequence(lit(0), lit(max_zoom)))
    return (
        with_position(scaled, ["id", "label"])
        .withColumn("zoom", zoom)
        .select(
            "id",
            "label",
            "zoom",
            _tile_index(col("x"), col("zoom")).alias("tile_x"),
            _tile_index(col("y"), col("zoom")).alias("tile_y"),
            col("position").alias("row_index"),
            "x",
            "y",
        )
    )


def rescale_members_to_zoom(members: DataFrame, zoom: int) -> DataFrame:
    """Reassign one zoom level of `assign_tiles` output to the tiles at `zoom`."""
    if not 0 <= zoom <= MAX_SUPPORTED_ZOOM:
        raise ValueError(
            f"a zoom must lie between 0 and {MAX_SUPPORTED_ZOOM}, not {zoom}"
        )
    tile_columns = {f"tile_{axis}": _tile_index(col(axis), lit(zoom)) for axis in "xy"}
    return members.withColumns({"zoom": lit(zoom), **tile_columns})


def subdivide_tiles(members: DataFrame, zoom: int) -> DataFrame:
    """Aggregate one zoom level of `assign_tiles` into finer tiles, with centroids in tile units."""
    x, y = col("x"), col("y")
    scaled = members.withColumns({"x": x * 2**zoom, "y": y * 2**zoom})
    return _summarize_tiles(scaled, x / 2**zoom, y / 2**zoom, zoom, zoom)


def _summarize_tiles(
    points: DataFrame, unit_x: Column, unit_y: Column, min_zoom: int, max_zoom: int
) -> DataFrame:
    finest_zoom = lit(max_zoom)

    def to_ancestor_index(name: str) -> Column:
        return expr(f"shiftright({name}, {max_zoom} - zoom)").alias(name)

    totals = [F.sum(name).alias(name) for name in ("n_points", "sum_x", "sum_y")]
    tile_keys = ["zoom", "tile_x", "tile_y"]
    n_points = col("n_points")
    top_label = F.min(
        struct((-n_points).alias("negated"), "label", "example_id")
    ).alias("leader")
    return (
        points.groupBy(
            _tile_index(unit_x, finest_zoom), _tile_index(unit_y, finest_zoom), "label"
        )
        .agg(count("*"), F.sum("x"), F.sum("y"), F.min("id"))
        .toDF("tile_x", "tile_y", "label", "n_points", "sum_x", "sum_y", "example_id")
        .withColumn("zoom", explode(sequence(lit(min_zoom), finest_zoom)))
        .groupBy(
            "zoom", to_ancestor_index("tile_x"), to_ancestor_index("tile_y"), "label"
        )
        .agg(*totals, F.min("example_id").alias("example_id"))
        .groupBy(*tile_keys)
        .agg(*totals, top_label)
        .select(
            *tile_keys,
            n_points,
            (col("sum_x") / n_points).alias("center_x"),
            (col("sum_y") / n_points).alias("center_y"),
            "leader.label",
            (-col("leader.negated") / n_points).alias("label_share"),
            "leader.example_id",
        )
    )


def _scale_to_unit_square(points: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return the checkpointed points and their x and y normalized to the bounding square."""
    points, min_x, min_y, extent = checkpoint_with_metrics(
        points,
        F.min("x"),
        F.min("y"),
        greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")),
    )
    origins = {"x": min_x or 0.0, "y": min_y or 0.0}
    return points, *(
        (col(axis) - origin) / (extent or 1.0) for axis, origin in origins.items()
    )


def _tile_index(unit_coord: Column, zoom: Column) -> Column:
    n_tiles = F.pow(lit(2), zoom)
    return least(floor(unit_coord * n_tiles), n_tiles - 1).cast("int")
