"""Read and write the manifest, a TSV of the files to download with their sizes and checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countscape import schemas

_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file or a folder of them; fail if a header does not match the schema."""
    return (
        spark.read.schema(schemas.MANIFEST)
        .options(**_CSV_OPTIONS, enforceSchema=False)
        .csv(path)
    )


def write_manifest(manifest_df: DataFrame, folder: str) -> None:
    """Write manifest rows to a new folder, in the format that `read_manifest` expects."""
    manifest_df.select("id", "filename", "md5", "size", "state").write.options(
        **_CSV_OPTIONS
    ).csv(folder)
