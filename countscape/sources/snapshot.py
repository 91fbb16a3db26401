"""Read a snapshot: a folder of Parquet tables containing a loaded cohort and a new delivery.

The cohort consists of `gene_counts`, `sample_sheet`, `clinical` and `file_metadata`. The delivery
consists of `file_manifest` and three archive tables with one row per raw file: `portal_files`,
`landed_files` and `cart_files`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countscape import schemas
from countscape.sources.files import write_files
from countscape.sources.storage import Storage


class Snapshot:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    @cached_property
    def gene_counts(self) -> DataFrame:
        return self._read("gene_counts", schemas.GENE_COUNTS)

    @cached_property
    def sample_sheet(self) -> DataFrame:
        columns = schemas.SAMPLE_SHEET_HEADERS.values()
        return self._read(
            "sample_sheet", ", ".join(f"{name} string" for name in columns)
        )

    @cached_property
    def clinical(self) -> DataFrame:
        return self.spark.read.parquet(self.path("clinical"))

    @cached_property
    def file_metadata(self) -> DataFrame:
        return self._read("file_metadata", schemas.METADATA_DOCUMENT)

    @cached_property
    def file_manifest(self) -> DataFrame:
        return self._read("file_manifest", schemas.MANIFEST)

    @cached_property
    def portal_files(self) -> DataFrame:
        return self._read("portal_files", "id string, filename string, content binary")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self._read(
            "landed_files", "path string, modified_at timestamp_ntz, content binary"
        )

    @cached_property
    def cart_files(self) -> DataFrame:
        return self._read(
            "cart_files", "path string, modified_at timestamp_ntz, content string"
        )


def restore_files(archive_df: DataFrame, folder: str) -> None:
    """Restore archived (path, content) rows as files; raise `OSError` if any write fails."""
    Storage(archive_df.sparkSession).make_folder(folder)
    error = write_files(archive_df, folder).agg(F.min("error")).first()[0]
    if error:
        raise OSError(f"could not restore every file under {folder}: {error}")
