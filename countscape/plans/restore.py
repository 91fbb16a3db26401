"""Restore a lake from a snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import regexp_replace

from countscape.plans.lake import Lake
from countscape.session import run_concurrently
from countscape.sources.manifest import write_manifest
from countscape.sources.snapshot import Snapshot, restore_files

# Maps each bronze table to its source table in the snapshot.
BRONZE_SOURCES = {
    "expression": "gene_counts",
    "sample_sheet": "sample_sheet",
    "clinical": "clinical",
    "metadata": "file_metadata",
}


def restore_lake(snapshot: Snapshot, *parts: str, lake: Lake | None = None) -> Lake:
    """Restore the given snapshot parts into `lake`, which defaults to a new scratch lake.

    'manifest', 'landing' and 'carts' are restored as raw files. A bronze table name registers the
    corresponding snapshot table in place, without copying its data.
    """
    lake = lake or Lake.scratch(snapshot.spark)
    run_concurrently(
        snapshot.spark, [partial(_restore_part, snapshot, lake, part) for part in parts]
    )
    return lake


def _restore_part(snapshot: Snapshot, lake: Lake, part: str) -> None:
    if part == "manifest":
        write_manifest(snapshot.file_manifest, lake.manifest)
    elif part == "landing":
        restore_files(snapshot.landed_files, lake.landing)
    elif part == "carts":
        path = regexp_replace("path", "^carts/", "")
        restore_files(snapshot.cart_files.withColumn("path", path), lake.carts)
    else:
        source = BRONZE_SOURCES[part]
        schema = getattr(snapshot, source).schema
        lake.table("bronze", part).adopt(
            snapshot.path(source), schema, f"adopting {source}"
        )
