"""Downloads files from the portal to the landing folder, and repairs missing or corrupt ones.

Each job checks the existing files first, so it can safely be interrupted and rerun.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, isnull, lit, when

from countscape.functions import paths
from countscape.operators import landing
from countscape.session import checkpoint, checkpoint_with_metrics
from countscape.sources.files import (
    compute_checksums,
    refresh_listing,
    list_files,
    write_files,
)
from countscape.sources.portal import Portal

log = logging.getLogger(__name__)


def download(
    manifest: DataFrame, portal: Portal, folder: str, retries: int = 1
) -> DataFrame:
    """Download the manifest's ids, then list every sample file in the folder.

    Files have status 'landed', with their size and MD5. An id that could not be downloaded yields
    one row with status 'unavailable'.
    """
    _, files = fetch_missing(manifest, portal, folder, retries)
    landed = compute_checksums(landing.filter_sample_files(files)).select(
        "id",
        paths.file_name(col("path")).alias("filename"),
        lit("landed").alias("status"),
        "size",
        "md5",
    )
    unavailable = landing.reconcile_manifest(
        manifest.dropna(subset="id"), files
    ).filter("n_files = 0")
    return landed.unionByName(
        unavailable.select("id", lit("unavailable").alias("status")),
        allowMissingColumns=True,
    )


def resume(
    manifest: DataFrame, portal: Portal, folder: str, retries: int = 1
) -> DataFrame:
    """Fetch the ids without a folder; report each manifest id's action, file count and bytes."""
    files_before, files_after = fetch_missing(manifest, portal, folder, retries)
    folder_stats = (
        landing.filter_sample_files(files_after)
        .groupBy("id")
        .agg(count("*").alias("n_files"), F.sum("size").alias("n_bytes"))
    )
    action = (
        when(col("status") == "landed", "kept")
        .when(col("n_files") > 0, "fetched")
        .otherwise("unavailable")
    )
    return (
        landing.reconcile_manifest(manifest, files_before)
        .filter(col("status") != "unlisted")
        .select("id", "status")
        .join(folder_stats, "id", "left")
        .select("id", action.alias("action"), "n_files", "n_bytes")
        .fillna(0)
    )


def repair(manifest: DataFrame, portal: Portal, folder: str) -> DataFrame:
    """Re-download each manifest file that is missing or fails size and MD5 validation.

    A download replaces a file only if it passes the same validation. Each file is reported as
    'kept', 'replaced', 'added' or 'failed', with its MD5 after the repair.
    """
    path = paths.landing_path("id", "filename").alias("path")
    expected = manifest.select("id", "filename", path).dropna().distinct()
    existing = landing.match_manifest(
        compute_checksums(list_files(manifest.sparkSession, folder)), manifest
    )
    file_status = checkpoint(
        expected.join(
            existing.select("path", "md5", "is_verified"), "path", "left"
        ).fillna(False)
    )
    to_repair = file_status.filter(~col("is_verified"))
    fetched = checkpoint(
        _to_landing_files(portal.fetch(to_repair)).join(to_repair, "path", "left_semi")
    )
    verified = checkpoint(
        landing.match_manifest(compute_checksums(fetched), manifest).filter(
            "is_verified"
        )
    )
    write_results = write_files(fetched.join(verified, "path", "left_semi"), folder)
    written = verified.join(write_results.filter(isnull("error")), "path", "left_semi")

    action = (
        when(col("is_verified"), "kept")
        .when(isnull("new_md5"), "failed")
        .when(isnull("md5"), "added")
        .otherwise("replaced")
    )
    return file_status.join(
        written.select("path", col("md5").alias("new_md5")), "path", "left"
    ).select(
        "id",
        "filename",
        action.alias("action"),
        coalesce("new_md5", "md5").alias("md5"),
    )


def fetch_missing(
    manifest: DataFrame, portal: Portal, folder: str, retries: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Fetch the manifest ids that have no folder; return the file listings before and after.

    An id is retried if one of its manifest files is still missing or one of its writes failed.
    The full folder is listed once; each attempt re-lists only the sample folders that it targeted.
    """
    files_before = files = list_files(manifest.sparkSession, folder)
    pending = landing.find_entries_without_folder(
        manifest.select("id", "filename").dropna(subset="id"), files
    )
    for attempt in range(1 + retries):
        pending, n_pending = checkpoint_with_metrics(pending, count("*"))
        if n_pending == 0:
            break
        log.info("Attempt %d: fetching for %d manifest rows", attempt + 1, n_pending)
        new_files = _to_landing_files(portal.fetch(pending))
        if attempt:
            new_files = new_files.join(files, "path", "left_anti")
        failed = write_files(new_files, folder).filter(col("error").isNotNull())
        files = refresh_listing(files, folder, _sample_folders(pending))
        expected = pending.withColumn("path", paths.landing_path("id", "filename"))
        failed_entries = landing.filter_sample_files(failed).select(
            "id", paths.file_name(col("path"))
        )
        pending = (
            expected.join(files, "path", "left_anti")
            .select("id", "filename")
            .union(failed_entries)
        )
    return files_before, files


def _sample_folders(entries: DataFrame) -> DataFrame:
    path = concat(lit(f"{paths.SAMPLES_FOLDER}/"), "id").alias("path")
    return entries.filter(paths.is_safe_path_segment(col("id"))).select(path).distinct()


def _to_landing_files(fetched: DataFrame) -> DataFrame:
    """Map fetched files to landing paths, dropping unsafe names to prevent path traversal."""
    is_safe = paths.is_safe_path_segment(col("id")) & paths.is_safe_path_segment(
        col("filename")
    )
    return fetched.filter(is_safe).select(
        paths.landing_path("id", "filename").alias("path"), "content"
    )
