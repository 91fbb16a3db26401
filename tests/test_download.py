"""Tests for failed, interrupted and retried downloads. Portals and their failures are simulated."""

from __future__ import annotations

import hashlib
import tarfile
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from countscape import schemas
from countscape.plans import download
from countscape.sources.files import refresh_listing, list_files
from countscape.sources.manifest import read_manifest
from countscape.sources.portal import TablePortal, UrlPortal
from tests.comparison import assert_rows_equal

SERVED_FILES = {
    "a/1.counts.gz": b"one",
    "a/annotations.txt": b"",
    "b é/2.counts.gz": b"two",
}


@dataclass
class RecordingPortal:
    """Test portal that records the IDs in each request and omits `flaky_id` from the first response."""

    served: TablePortal
    flaky_id: str = ""
    requests: list[set[str]] = field(default_factory=list)

    def fetch(self, requested_files: DataFrame) -> DataFrame:
        self.requests.append({row.id for row in requested_files.collect()})
        failing_id = self.flaky_id if len(self.requests) == 1 else ""
        return self.served.fetch(
            requested_files.filter(requested_files.id != failing_id)
        )


@pytest.fixture
def manifest(spark):
    rows = [
        (*path.split("/"), hashlib.md5(content).hexdigest(), len(content), "released")
        for path, content in SERVED_FILES.items()
        if path.endswith(".gz")
    ]
    rows.append(("gone", "3.counts.gz", None, None, None))
    return spark.createDataFrame(rows, schemas.MANIFEST)


@pytest.fixture
def portal(spark):
    files = [(*path.split("/"), content) for path, content in SERVED_FILES.items()]
    return RecordingPortal(make_table_portal(spark, files))


def make_table_portal(spark, rows) -> TablePortal:
    return TablePortal(
        spark.createDataFrame(rows, "id string, filename string, content binary")
    )


def read_folder_files(folder: Path) -> dict[str, bytes]:
    files = filter(Path.is_file, folder.rglob("*"))
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


def get_modification_times(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def test_retries_failed_ids_once_and_skips_downloaded_ids(manifest, portal, tmp_path):
    portal.flaky_id = "a"
    download.fetch_missing(manifest, portal, str(tmp_path / "landing"))
    assert portal.requests == [{"a", "b é", "gone"}, {"a", "gone"}]
    assert read_folder_files(tmp_path / "landing" / "expression") == SERVED_FILES

    mtimes_before = get_modification_times(tmp_path)
    download.fetch_missing(manifest, portal, str(tmp_path / "landing"), retries=0)
    assert portal.requests[2:] == [{"gone"}]
    assert get_modification_times(tmp_path) == mtimes_before


def test_task_failure_leaves_no_partial_files(manifest, portal, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

    files = portal.served.files
    flaky_portal = TablePortal(files.mapInArrow(fail_first_attempt, files.schema))
    download.fetch_missing(manifest, flaky_portal, str(tmp_path / "landing"))
    assert read_folder_files(tmp_path / "landing" / "expression") == SERVED_FILES


def test_write_failure_does_not_abort_other_downloads(manifest, portal, tmp_path):
    (tmp_path / "landing" / "expression").mkdir(parents=True)
    (tmp_path / "landing" / "expression" / "a").write_text("in the way of the folder")
    report = download.download(manifest, portal, str(tmp_path / "landing"))
    expected = [("a", "unavailable"), ("b é", "landed"), ("gone", "unavailable")]
    assert_rows_equal(report.select("id", "status"), expected)
    assert len(read_folder_files(tmp_path)) == 2


def test_prevents_path_traversal_outside_sample_folder(spark, tmp_path):
    file_keys = [("..", "x"), ("a", "../../x"), ("a/b", "x"), ("a", "..")]
    manifest = spark.createDataFrame(file_keys, "id string, filename string")
    portal = make_table_portal(spark, [(*file_key, b"x") for file_key in file_keys])
    download.fetch_missing(manifest, portal, str(tmp_path / "landing"))
    assert read_folder_files(tmp_path) == {}


def test_url_portal_downloads_files_and_reports_broken_urls(manifest, tmp_path):
    for path, content in SERVED_FILES.items():
        (tmp_path / "portal" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "portal" / path).write_bytes(content)
    portal = UrlPortal(tmp_path.as_uri() + "/portal/{id}/{filename}", connections=3)
    report = download.download(manifest, portal, str(tmp_path / "landing"))
    assert_rows_equal(
        report.select("id", "size"), [("a", 3), ("b é", 3), ("gone", None)]
    )


def test_fetch_by_id_supports_archives_and_single_files(spark, tmp_path):
    (tmp_path / "portal").mkdir()
    (tmp_path / "portal" / "b é").write_bytes(SERVED_FILES["b é/2.counts.gz"])
    with tarfile.open(tmp_path / "portal" / "a", "w:gz") as archive:
        for path in ("a/1.counts.gz", "a/annotations.txt"):
            (tmp_path / "member").write_bytes(SERVED_FILES[path])
            archive.add(tmp_path / "member", path)
    file_keys = [("a", None), ("b é", "2.counts.gz"), ("gone", None)]
    manifest = spark.createDataFrame(file_keys, "id string, filename string")
    portal = UrlPortal(tmp_path.as_uri() + "/portal/{id}")
    download.fetch_missing(manifest, portal, str(tmp_path / "landing"))
    assert read_folder_files(tmp_path / "landing" / "expression") == SERVED_FILES


def test_refresh_listing_rescans_only_given_folders(spark, tmp_path):
    def create_files(*paths: str) -> None:
        for path in paths:
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_text("x")

    create_files("e/a/old", "e/b/old")
    listing = list_files(spark, str(tmp_path))
    create_files("e/a/logs/new", "e/b/new")
    refreshed = refresh_listing(
        listing, str(tmp_path), spark.createDataFrame([["e/a"], ["e/z"]], ["path"])
    )
    assert_rows_equal(
        refreshed.select("path"), [("e/a/old",), ("e/a/logs/new",), ("e/b/old",)]
    )


def test_repair_writes_only_verified_content_and_is_idempotent(
    spark, manifest, tmp_path
):
    landing_dir = tmp_path / "landing"
    for path in ("a/1.counts.gz", "b é/2.counts.gz"):
        (landing_dir / "expression" / path).parent.mkdir(parents=True)
        (landing_dir / "expression" / path).write_bytes(b"cut")
    portal = make_table_portal(
        spark, [("a", "1.counts.gz", b"one"), ("b é", "2.counts.gz", b"bad")]
    )
    report = download.repair(manifest, portal, str(landing_dir)).select("id", "action")
    assert_rows_equal(
        report, [("a", "replaced"), ("b é", "failed"), ("gone", "failed")]
    )
    assert read_folder_files(landing_dir / "expression") == {
        "a/1.counts.gz": b"one",
        "b é/2.counts.gz": b"cut",
    }

    mtimes_before = get_modification_times(tmp_path)
    assert (
        download.repair(manifest, portal, str(landing_dir))
        .filter("action = 'kept'")
        .count()
        == 1
    )
    assert get_modification_times(tmp_path) == mtimes_before


def test_missing_folder_returns_empty_listing(spark, tmp_path):
    assert list_files(spark, str(tmp_path / "nowhere")).isEmpty()


def test_read_manifest_parses_size_as_long(spark, tmp_path):
    manifest_path = tmp_path / "manifest.tsv"
    manifest_path.write_text("id\tfilename\tmd5\tsize\tstate\na\tf\t\t5000000000\tok\n")
    manifest = read_manifest(spark, str(manifest_path))
    assert_rows_equal(manifest, [("a", "f", None, 5_000_000_000, "ok")])
