"""Clients for downloading files from a data portal."""

from __future__ import annotations

import http.client
import io
import logging
import posixpath
import tarfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from countscape.operators.joins import join_lookup
from countscape.session import get_task_slots

_TRANSFER_ERRORS = (
    OSError,
    EOFError,
    http.client.HTTPException,
    tarfile.TarError,
    zlib.error,
)


class Portal(Protocol):
    def fetch(self, manifest_df: DataFrame) -> DataFrame:
        """Return the id, filename and content of the files served for the given manifest rows.

        Unavailable files must be skipped without failing the job.
        """


@dataclass(frozen=True)
class TablePortal:
    """A portal backed by an (id, filename, content) table. Serves all files for a requested id."""

    files: DataFrame

    def fetch(self, manifest_df: DataFrame) -> DataFrame:
        available_df = self.files.select("id", "filename", "content")
        return join_lookup(
            available_df, manifest_df.select("id").distinct(), "id", "left_semi"
        )


@dataclass(frozen=True)
class UrlPortal:
    """A portal that serves files at a URL such as `https://host/data/{id}/{filename}`.

    Without `{filename}`, each id is requested once, whether or not the manifest lists a file for
    it. The response is either a tar archive of all the id's files, including sidecar files, or a
    single file named by the response headers or the manifest.

    `connections` is the number of download tasks and defaults to one per core.
    """

    url_template: str
    connections: int | None = None
    timeout_seconds: float = 120.0

    def fetch(self, manifest_df: DataFrame) -> DataFrame:
        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in (row for batch in batches for row in batch.to_pylist()):
                try:
                    for filename, content in self._files(request):
                        record = {
                            "id": request["id"],
                            "filename": filename,
                            "content": content,
                        }
                        yield pa.RecordBatch.from_pylist([record])
                except _TRANSFER_ERRORS as error:
                    logging.getLogger(__name__).warning(
                        "Could not fetch %s: %s", request, error
                    )

        if "{filename}" in self.url_template:
            requests_df = manifest_df.select("id", "filename").dropna().distinct()
        else:
            default_filename = coalesce(F.min("filename"), col("id")).alias("filename")
            requests_df = (
                manifest_df.dropna(subset="id").groupBy("id").agg(default_filename)
            )
        n_tasks = self.connections or get_task_slots(manifest_df.sparkSession)
        return requests_df.repartition(n_tasks, "id", "filename").mapInArrow(
            download_partition, "id string, filename string, content binary"
        )

    def _files(self, request: dict[str, str]) -> Iterator[tuple[str, bytes]]:
        url = self.url_template.format(
            **{key: quote(value, "") for key, value in request.items()}
        )
        with urlopen(url, timeout=self.timeout_seconds) as response:
            content = response.read()
            response_filename = response.headers.get_filename()
        if "{filename}" in self.url_template:
            yield request["filename"], content
        elif not tarfile.is_tarfile(io.BytesIO(content)):
            yield response_filename or request["filename"], content
        else:
            with tarfile.open(fileobj=io.BytesIO(content)) as archive:
                for member in filter(tarfile.TarInfo.isfile, archive):
                    yield posixpath.basename(member.name), archive.extractfile(
                        member
                    ).read()
