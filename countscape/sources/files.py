"""List, checksum and write raw files on the executors.

Spark's file sources skip empty files and names that start with `_` or `.`, but a download audit
must include them, so tasks traverse the folders directly.

A *files* table has one row per file: its relative `path`, and either the `location` where tasks
can open it, or its bytes as `content`.
"""

from __future__ import annotations

import contextlib
import hashlib
import io
import math
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    max_by,
    md5,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from countscape.session import checkpoint, checkpoint_with_metrics, get_task_slots
from countscape.sources.storage import Storage

BYTES_PER_TASK = 128 * 1024 * 1024
ENTRIES_PER_BATCH = 10_000

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(//(?P<host>[^/]*))?(?P<path>/.*)", re.S
)

# (relative path, size, modification time). Size and time are None for a folder not yet expanded.
_Entry = tuple[str, int | None, int | None]
_ENTRIES_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us")}
)


class TaskFileSystems:
    """Per-task cache of file system connections, keyed by scheme and host."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        parts = _LOCATION_PATTERN.fullmatch(location)
        scheme = "s3" if parts["scheme"] == "s3a" else parts["scheme"]
        root = f"{scheme}://{parts['host'] or ''}/"
        if root not in self._systems:
            self._systems[root] = fs.FileSystem.from_uri(root)
        filesystem, prefix = self._systems[root]
        return filesystem, prefix.rstrip("/") + parts["path"]

    def open(self, source: str | bytes) -> BinaryIO:
        """Open a binary stream from a file's `location` or `content`."""
        if isinstance(source, bytes):
            return io.BytesIO(source)
        filesystem, path = self.resolve(source)
        return io.BufferedReader(filesystem.open_input_stream(path, compression=None))


def bytes_column(files_df: DataFrame) -> str:
    """Return the name of the column to read file bytes from: `content` or `location`."""
    return "content" if "content" in files_df.columns else "location"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly list the path, size, modified_at and location of every file under `folder`.

    No file is opened. First-level folders (such as carts) and second-level folders (one per
    sample) are distributed across the cluster before they are listed. The result is partitioned by
    path, at about 128 MiB of files per partition, to avoid skewed reads when one folder holds
    most of the files.
    """
    folder = Storage(spark).qualify(folder)
    if not Storage(spark).exists(folder):
        listing_schema = _ENTRIES_SCHEMA.append(pa.field("location", pa.string()))
        return spark.createDataFrame(
            listing_schema.empty_table(), from_arrow_schema(listing_schema, True)
        )
    level1_df = _expand_folders(
        spark.range(1, numPartitions=1).select(lit("").alias("path")), folder
    )
    level2_df = _expand_folders(
        level1_df.repartition(get_task_slots(spark), "path"), folder
    )
    return _repartition_by_size(_list_files_recursively(level2_df, folder))


def refresh_listing(
    files_df: DataFrame, folder: str, subfolders_df: DataFrame
) -> DataFrame:
    """Rescan only the paths in `subfolders_df` and upsert their files into a listing of `folder`."""
    fresh_df = _list_files_recursively(
        subfolders_df, Storage(files_df.sparkSession).qualify(folder)
    )
    combined_df = files_df.withColumn("is_fresh", lit(False)).union(
        fresh_df.select("*", lit(True))
    )
    latest_file = max_by(struct(*files_df.columns), "is_fresh").alias("file")
    return _repartition_by_size(
        combined_df.groupBy("path").agg(latest_file).select("file.*")
    )


def with_recorded_times(files_df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
    """Replace `modified_at` in a listing of copied files with the originals', joined on `path`."""
    joined_df = files_df.drop("modified_at").join(
        timestamps_df.select("path", "modified_at"), "path"
    )
    return _repartition_by_size(joined_df.select(*files_df.columns))


def compute_checksums(files_df: DataFrame) -> DataFrame:
    """Replace each file's `content` or `location` with its `size` in bytes and lower-case `md5`."""
    if bytes_column(files_df) == "content":
        size = octet_length("content").cast("bigint")
        return files_df.withColumns({"size": size, "md5": md5("content")}).drop(
            "content"
        )

    @arrow_udf("string")
    def compute_md5(locations: pa.Array) -> pa.Array:
        filesystems, digests = TaskFileSystems(), []
        for location in locations.to_pylist():
            with filesystems.open(location) as stream:
                digests.append(hashlib.file_digest(stream, "md5").hexdigest())
        return pa.array(digests, pa.string())

    return files_df.withColumn("md5", compute_md5("location")).drop("location")


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each row's `content` to its `path` under `folder`; return path and error.

    Each file is staged in a sibling folder and then moved into place, so writes are atomic even
    when tasks are retried. A failed write is reported in the `error` column and does not fail
    the job.
    """
    folder = Storage(files_df.sparkSession).qualify(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = TaskFileSystems().resolve(folder)
        for batch in batches:
            errors = []
            for row in batch.to_pylist():
                try:
                    _write_atomically(filesystem, root, **row)
                    errors.append(None)
                except (OSError, ValueError) as error:
                    errors.append(f"{type(error).__name__}: {error}")
            yield pa.record_batch(
                {"path": batch["path"], "error": pa.array(errors, pa.string())}
            )

    content_df = files_df.select("path", col("content").cast("binary"))
    return checkpoint(
        content_df.mapInArrow(write_partition, "path string, error string")
    )


def _list_files_recursively(entries_df: DataFrame, folder: str) -> DataFrame:
    """List the files at or under each entry and add their `location`."""
    partitioned_df = entries_df.repartition(
        get_task_slots(entries_df.sparkSession), "path"
    )
    location = concat(lit(f"{folder}/"), "path")
    return _expand_folders(partitioned_df, folder, recursive=True).withColumn(
        "location", location
    )


def _repartition_by_size(files_df: DataFrame) -> DataFrame:
    listing_df, n_bytes = checkpoint_with_metrics(files_df, F.sum("size"))
    n_partitions = max(
        get_task_slots(files_df.sparkSession),
        math.ceil((n_bytes or 0) / BYTES_PER_TASK),
    )
    return listing_df.repartition(n_partitions, "path")


def _expand_folders(
    entries_df: DataFrame, folder: str, recursive: bool = False
) -> DataFrame:
    """Replace folder entries (those without a size) with their children; pass files through."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = TaskFileSystems().resolve(folder)

        def list_folder(path: str) -> Iterator[_Entry]:
            for name, size, modified_at in _iter_folder_entries(
                filesystem, posixpath.join(root, path)
            ):
                if size is None and recursive:
                    yield from list_folder(posixpath.join(path, name))
                else:
                    yield posixpath.join(path, name), size, modified_at

        def expand_entry(row: dict) -> Iterable[_Entry]:
            return (
                list_folder(row["path"])
                if row.get("size") is None
                else [tuple(row.values())]
            )

        rows = (row for batch in batches for row in batch.to_pylist())
        expanded_entries = (entry for row in rows for entry in expand_entry(row))
        while chunk := list(islice(expanded_entries, ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_ENTRIES_SCHEMA)

    return entries_df.mapInArrow(
        expand_partition, from_arrow_schema(_ENTRIES_SCHEMA, prefer_timestamp_ntz=True)
    )


def _iter_folder_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[_Entry]:
    """Yield the children of `folder`, if it is a directory. Local listings are streamed lazily."""
    if filesystem.get_file_info(folder).type != fs.FileType.Directory:
        return
    if isinstance(filesystem, fs.LocalFileSystem):
        infos = (filesystem.get_file_info(entry.path) for entry in os.scandir(folder))
    else:
        infos = filesystem.get_file_info(fs.FileSelector(folder))
    for info in infos:
        if info.is_file:
            yield info.base_name, info.size, info.mtime_ns // 1000
        elif info.type == fs.FileType.Directory:
            yield info.base_name, None, None


def _write_atomically(
    filesystem: fs.FileSystem, root: str, path: str, content: bytes
) -> None:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path")
    temp_path = f"{root}.incoming/{uuid.uuid4().hex}"
    target_path = f"{root}/{path}"
    try:
        filesystem.create_dir(posixpath.dirname(temp_path))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(temp_path, target_path)
    except BaseException:
        with contextlib.suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
