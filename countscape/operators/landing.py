"""Reconciliation of the landing folder against the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from countscape.functions import paths
from countscape.operators.joins import join_lookup
from countscape.session import checkpoint


def describe_files(listing: DataFrame) -> DataFrame:
    """Return each file's path, sample id, name and size, and flag count files by name."""
    path = col("path")
    return listing.select(
        "path",
        paths.folder_id(path).alias("id"),
        paths.file_name(path).alias("name"),
        "size",
        paths.is_count_file(path).alias("is_count_file"),
    )


def filter_sample_files(files: DataFrame) -> DataFrame:
    """Keep files at any depth under a sample folder and add the sample's `id`."""
    path = col("path")
    return files.filter(paths.in_sample_folder(path)).withColumn(
        "id", paths.folder_id(path)
    )


def find_entries_without_folder(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return manifest rows with no matching sample folder, including rows with a null id."""
    return join_lookup(
        manifest, filter_sample_files(files).select("id").distinct(), "id", "left_anti"
    )


def reconcile_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each id in the manifest or landing folder as 'landed', 'missing' or 'unlisted'."""
    tagged_ids = manifest.select("id", lit(True).alias("listed")).unionByName(
        filter_sample_files(files).select("id", lit(False).alias("listed"))
    )
    id_counts = tagged_ids.groupBy("id").agg(
        count_if("listed").alias("n_manifest_rows"),
        count_if(~col("listed")).alias("n_files"),
    )
    status = (
        when(col("n_files") == 0, "missing")
        .when(col("n_manifest_rows") == 0, "unlisted")
        .otherwise("landed")
    )
    return id_counts.select("id", status.alias("status"), "n_manifest_rows", "n_files")


def verify_checksums(manifest: DataFrame, checksums: DataFrame) -> DataFrame:
    """Classify distinct manifest entries as 'ok', 'missing', 'size_mismatch' or 'md5_mismatch'."""
    entries = manifest.select("id", "filename", "md5", "size").distinct()
    actual = checksums.withColumnsRenamed({"size": "found_size", "md5": "found_md5"})
    status = (
        when(isnull("found_size"), "missing")
        .when(col("size") != col("found_size"), "size_mismatch")
        .when(lower("md5") != col("found_md5"), "md5_mismatch")
        .otherwise("ok")
    )
    return (
        entries.withColumn("path", paths.landing_path("id", "filename"))
        .join(actual, "path", "left")
        .select(*entries.columns, "found_size", "found_md5", status.alias("status"))
    )


def match_manifest(checksums: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `is_listed` and `is_verified` flags by matching each file against the manifest.

    A file is verified if any of its entries matches on both size and MD5. A null size or MD5 in
    the manifest matches any value.
    """
    entries = manifest.select(
        paths.landing_path("id", "filename").alias("path"),
        struct("size", lower("md5").alias("md5")).alias("entry"),
    ).distinct()
    is_listed = col("entry").isNotNull()
    is_match = (coalesce("entry.size", "size") == col("size")) & (
        coalesce("entry.md5", "md5") == col("md5")
    )
    return (
        checksums.join(entries, "path", "left")
        .groupBy(*checksums.columns)
        .agg(
            bool_or(is_listed).alias("is_listed"),
            bool_or(is_listed & is_match).alias("is_verified"),
        )
    )


def find_duplicate_files(checksums: DataFrame) -> DataFrame:
    """Find non-empty files with the same size and MD5 as another file.

    `first_path` identifies each duplicate group by its earliest copy, with ties broken by smallest
    path. `doubles_counts` flags later copies within a sample folder, since loading them would
    double-count that sample's reads. `n_ids` > 1 means the same data is stored under multiple ids.
    """
    files = checkpoint(filter_sample_files(checksums).filter(col("size") > 0))
    content_keys = ["size", "md5"]
    earliest = col("earliest")
    folder_stats = files.groupBy(*content_keys, "id").agg(
        count("*").alias("n_files"),
        F.min(struct("modified_at", "path")).alias("earliest"),
    )
    content_stats = folder_stats.groupBy(*content_keys).agg(
        F.min(earliest)["path"].alias("first_path"),
        F.sum("n_files").alias("n_copies"),
        count("*").alias("n_ids"),
    )
    duplicates = join_lookup(
        files, content_stats.filter(col("n_copies") > 1), content_keys
    )
    return join_lookup(duplicates, folder_stats, [*content_keys, "id"]).select(
        "path",
        "id",
        "first_path",
        "n_copies",
        "n_ids",
        (col("path") != earliest["path"]).alias("doubles_counts"),
    )


def summarize_hourly_progress(matched_files: DataFrame) -> DataFrame:
    """Count files, bytes, listed files and verified files per clock hour of `modified_at`."""
    modified_at = col("modified_at")
    hour = to_date(modified_at).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(modified_at)
    )
    return matched_files.groupBy(hour.alias("hour_start")).agg(
        count("*").alias("n_files"),
        F.sum("size").alias("n_bytes"),
        count_if("is_listed").alias("n_listed"),
        count_if("is_verified").alias("n_verified"),
    )
