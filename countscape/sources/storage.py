"""Folder and small-file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Storage:
    """A thin wrapper around the Hadoop FileSystem calls needed to maintain table history."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def qualify(self, location: str) -> str:
        """Return the fully qualified location, so that it resolves identically on every node."""
        filesystem, path = self._locate(location)
        return filesystem.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        filesystem, path = self._locate(location)
        return filesystem.exists(path)

    def is_empty(self, folder: str) -> bool:
        filesystem, path = self._locate(folder)
        return not filesystem.listStatusIterator(path).hasNext()

    def make_folder(self, location: str) -> None:
        filesystem, path = self._locate(location)
        filesystem.mkdirs(path)

    def names_in(self, folder: str) -> list[str]:
        filesystem, path = self._locate(folder)
        entries = filesystem.listStatus(path) if filesystem.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def measure(self, location: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the data files at or under `location`."""
        filesystem, path = self._locate(location)
        summary = filesystem.getContentSummary(path)
        return (
            summary.getFileCount() - self.exists(f"{location}/_SUCCESS"),
            summary.getLength(),
        )

    def read_text(self, location: str) -> str:
        filesystem, path = self._locate(location)
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a text file atomically; raise `FileExistsError` if it already exists."""
        filesystem, path = self._locate(location)
        temp_path = self._path(path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if filesystem.exists(path) or not filesystem.rename(temp_path, path):
            filesystem.delete(temp_path, False)
            raise FileExistsError(location)

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path
