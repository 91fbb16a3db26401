"""Tests for rendering the sample map as an HTML page."""

from __future__ import annotations

import json
import re

import pytest

from countscape.operators.map_tiles import (
    Tile,
    subdivide_tiles,
    rescale_members_to_zoom,
    assign_tiles,
    build_tile_pyramid,
)
from countscape.sources.browser_page import MAX_PAGE_ZOOM, render_page
from tests.comparison import assert_rows_equal

# Synthetic XSS payload that would execute if the page did not escape labels.
XSS_LABEL = "</script><script>alert('é')</script>"


@pytest.fixture(scope="module")
def tiles(spark):
    points = [
        ("a", XSS_LABEL, 0.0, 0.0),
        ("b", "lung", 0.0, 0.0),
        ("c", None, 1.0, 2.0),
    ]
    return build_tile_pyramid(spark.createDataFrame(points, ["id", "label", "x", "y"]))


def test_page_includes_all_samples_and_escapes_labels(tiles):
    embedded_json = re.search(
        r'application/json">(.*?)</script>', render_page(tiles, "tissue")
    )[1]
    field_names = "x", "y", "size", "label", "labeled", "id", "tile"
    marks = [
        (0, 0, 2, XSS_LABEL, 1, "a", "8 0 0"),
        (1, 2, 1, None, 1, "c", "8 128 255"),
    ]
    expected = {
        "column": "tissue",
        "marks": [dict(zip(field_names, mark)) for mark in marks],
    }
    assert json.loads(embedded_json) == expected


def test_rejects_zoom_above_maximum(tiles):
    with pytest.raises(ValueError):
        render_page(tiles, "tissue", MAX_PAGE_ZOOM + 1)


def test_zoomed_tile_separates_its_samples_and_excludes_others(spark):
    dense_points = [(f"s{i}", "lung", 0.5 + i / 2**16, 0.25) for i in range(5)]
    corner_points = [("low", "skin", 0.0, 0.0), ("high", "skin", 1.0, 1.0)]
    points = spark.createDataFrame(
        [*dense_points, *corner_points], ["id", "label", "x", "y"]
    )
    members = assign_tiles(points, 16)
    base_members = members.filter("zoom = 8")
    assert_rows_equal(
        rescale_members_to_zoom(base_members, 16), members.filter("zoom = 16").collect()
    )

    page = render_page(
        subdivide_tiles(base_members, 16), "tissue", 16, Tile(8, 128, 64)
    )
    marks = json.loads(re.search(r'application/json">(.*?)</script>', page)[1])["marks"]
    expected = [(f"s{i}", 2**15 + i, f"16 {2**15 + i} {2**14}") for i in range(5)]
    assert [(mark["id"], mark["x"], mark["tile"]) for mark in marks] == expected
