"""Render the sample map as a self-contained HTML page with zoom, hover and label highlighting."""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from countscape.operators.map_tiles import Tile

# Limits a page to a 256 x 256 grid of markers, regardless of cohort size. Each marker includes its
# tile coordinates, which can be used as the region of a drill-down page.
MAX_PAGE_ZOOM = 8


def render_page(
    tiles: DataFrame,
    label_column: str,
    zoom: int = MAX_PAGE_ZOOM,
    region: Tile = Tile(),
) -> str:
    """Render an HTML page with one marker per non-empty tile in `region` at the given zoom."""
    if not 0 <= zoom - region.zoom <= MAX_PAGE_ZOOM:
        raise ValueError(
            f"zoom {zoom} is not within {MAX_PAGE_ZOOM} levels below {region}"
        )
    markers = tiles.filter(region.covers(zoom)).select(
        F.round("center_x", 4).alias("x"),
        F.round("center_y", 4).alias("y"),
        col("n_points").alias("size"),
        "label",
        F.round(col("label_share") * col("n_points")).cast("bigint").alias("labeled"),
        col("example_id").alias("id"),
        concat_ws(" ", "zoom", "tile_x", "tile_y").alias("tile"),
    )
    payload = {
        "column": label_column,
        "marks": markers.toArrow().sort_by("id").to_pylist(),
    }
    # Labels are untrusted input, so escape "<" to prevent them from closing the script element.
    escaped_json = json.dumps(payload).replace("<", "\\u003c")
    template = (
        files(__package__).joinpath("browser_page.html").read_text(encoding="utf-8")
    )
    return template.replace("{{map}}", escaped_json)
