"""Jobs that download a delivery and validate its raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countscape.functions import paths
from countscape.operators import file_quality, landing
from countscape.plans import bronze, download
from countscape.plans.restore import restore_lake
from countscape.sources import count_files
from countscape.sources.carts import SAMPLE_SHEET_FILES
from countscape.sources.files import compute_checksums, list_files
from countscape.sources.manifest import read_manifest
from countscape.sources.portal import TablePortal
from countscape.sources.snapshot import Snapshot


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest from a TSV file, parsing `size` as a number."""
    return read_manifest(
        spark, restore_lake(Snapshot(spark, data_dir), "manifest").manifest
    )


def download_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download all manifest ids to an empty landing directory and report the status of each."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore_lake(snapshot, "manifest")
    manifest = read_manifest(spark, lake.manifest)
    return download.download(manifest, TablePortal(snapshot.portal_files), lake.landing)


def resume_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted download, fetching only the ids that have no directory yet."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore_lake(snapshot, "landing")
    return download.resume(
        snapshot.file_manifest, TablePortal(snapshot.portal_files), lake.landing
    )


def repair_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-download manifest files that are missing or fail size or checksum validation."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore_lake(snapshot, "landing")
    return download.repair(
        snapshot.file_manifest, TablePortal(snapshot.portal_files), lake.landing
    )


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the landing directory with its sample id and size, without reading it."""
    lake = restore_lake(Snapshot(spark, data_dir), "landing")
    return landing.describe_files(list_files(spark, lake.landing))


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the landing directory, flagging missing and unlisted ids."""
    snapshot = Snapshot(spark, data_dir)
    return landing.reconcile_manifest(snapshot.file_manifest, snapshot.landed_files)


def verify_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manifest entry with the size and MD5 checksum of its landed file."""
    snapshot = Snapshot(spark, data_dir)
    return landing.verify_checksums(
        snapshot.file_manifest, compute_checksums(snapshot.landed_files)
    )


def copied_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical landed count files and flag duplicates that would be double-counted."""
    files = Snapshot(spark, data_dir).landed_files.filter(
        paths.is_count_file(col("path"))
    )
    return landing.find_duplicate_files(compute_checksums(files))


def peek_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ten lines of each count file and sample sheet; null if corrupt."""
    snapshot = Snapshot(spark, data_dir)
    landed_count_files = snapshot.landed_files.filter(paths.is_count_file(col("path")))
    chunks = count_files.read_line_chunks(
        count_files.inspect_count_files(landed_count_files)
    )
    sample_sheets = snapshot.cart_files.filter(
        col("path").endswith(f"/{SAMPLE_SHEET_FILES}")
    )
    return (
        landed_count_files.select("path")
        .join(file_quality.head_and_tail(chunks), "path", "left")
        .unionByName(
            file_quality.head_and_tail(file_quality.text_chunks(sample_sheets))
        )
    )


def rejected_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt count files and invalid lines, with the rejection reason."""
    lake = restore_lake(Snapshot(spark, data_dir), "landing")
    return bronze.quarantine_count_lines(lake).read()


def read_assignment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of reads assigned to genes in each count file, using its footer."""
    files = count_files.inspect_count_files(Snapshot(spark, data_dir).landed_files)
    return file_quality.assignment_rates(count_files.read_lines(files))
