"""Readers for sample sheet, clinical and metadata exports, with one directory per download cart."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    nullif,
    replace,
    rtrim,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from countscape import schemas
from countscape.functions.names import deduplicate_column_names
from countscape.operators.joins import join_lookup
from countscape.session import checkpoint, checkpoint_with_metrics
from countscape.sources.files import TaskFileSystems, list_files
from countscape.sources.storage import Storage

SAMPLE_SHEET_FILES = "sample_sheet.tsv"
CLINICAL_FILES = "clinical.tsv"
METADATA_FILES = "metadata.json"

_TSV_OPTIONS = {"header": True, "sep": "\t", "quote": "", "lineSep": "\n"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_sample_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sample sheets under `folder`, selecting five columns renamed to snake_case."""
    column_mapping = schemas.SAMPLE_SHEET_HEADERS
    sheets = read_tsv(spark, folder, SAMPLE_SHEET_FILES, required=list(column_mapping))
    return sheets.select(*column_mapping).withColumnsRenamed(column_mapping)


def read_clinical(spark: SparkSession, folder: str) -> DataFrame:
    """Read all clinical exports under `folder`, keeping every column as a raw string."""
    return read_tsv(spark, folder, CLINICAL_FILES, required=schemas.STUDY_COLUMNS)


def read_tsv(
    spark: SparkSession, folder: str, pattern: str, required: Sequence[str]
) -> DataFrame:
    """Read unquoted TSV files matching `pattern`, resolving columns from each file's header.

    Spark's CSV source applies one header to all files, which silently misaligns the columns of
    exports created with different settings. To avoid this, all files are parsed by position in a
    single scan, and each file's header maps positions to column names. Columns missing from a
    file, including `required` ones, are null.
    """
    headers, distinct_headers = checkpoint_with_metrics(
        _read_headers(spark, folder, pattern), collect_set("names")
    )
    columns = list(
        dict.fromkeys(
            name for names in [*sorted(distinct_headers), required] for name in names
        )
    )
    if not distinct_headers:
        return spark.createDataFrame([], _string_schema(columns))

    raw_schema = _string_schema(
        [f"field_{position}" for position in range(max(map(len, distinct_headers)))]
    )
    rows = _scan(
        spark, folder, pattern, format="csv", schema=raw_schema, **_TSV_OPTIONS
    )
    rows = rows.select("_metadata.file_path", array(*raw_schema.names).alias("fields"))
    indices = transform(lit(columns), lambda name: array_position("names", name) - 1)
    joined = join_lookup(
        rows, headers.select("file_path", indices.alias("places")), "file_path"
    )
    values = transform(
        "places", lambda index: _clean_field(get("fields", index.cast("int")))
    )
    return (
        joined.select(values.alias("values"))
        .selectExpr(*(f"values[{position}]" for position in range(len(columns))))
        .toDF(*columns)
    )


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per metadata document, skipping files that are not valid JSON arrays."""
    return _parse_documents(_read_metadata_arrays(spark, folder))


def read_metadata_with_rejects(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `read_metadata` result and each rejected file's path and error, in one scan."""
    valid = checkpoint(
        _read_metadata_arrays(spark, folder).filter(col("documents").isNotNull())
    )
    exports = list_files(spark, folder).filter(
        substring_index("path", "/", -1) == METADATA_FILES
    )
    invalid = exports.join(valid.select("location"), "location", "left_anti")
    reject_reason = lit("The file is not a complete JSON array").alias("problem")
    return _parse_documents(valid), invalid.select("path", reject_reason)


def _parse_documents(metadata_arrays: DataFrame) -> DataFrame:
    raw_documents = metadata_arrays.select(explode("documents").alias("text"))
    return raw_documents.select(
        inline(array(from_json("text", schemas.METADATA_DOCUMENT)))
    )


def _read_metadata_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export's location and its raw JSON documents (null if the file is invalid).

    Spark's JSON source treats a single object as a one-element array and ignores content after
    the array. Wrapping the file in an object with a trailing sentinel field rejects both cases.
    """
    wrapped = concat(lit('{"documents":'), "value", lit(',"complete":true}'))
    parsed = from_json(
        wrapped, "documents array<string>, complete boolean", _STRICT_JSON_OPTIONS
    )
    return (
        _scan(spark, folder, METADATA_FILES, format="text", wholetext=True)
        .select(_source_file_path().alias("location"), inline(array(parsed)))
        .select("location", when(col("complete"), col("documents")).alias("documents"))
    )


def _read_headers(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return each file's path and column `names`, reading only the header line."""

    @arrow_udf("array<string>")
    def read_column_names(locations: pa.Array) -> pa.Array:
        filesystems, headers = TaskFileSystems(), []
        for location in locations.to_pylist():
            with filesystems.open(location) as stream:
                line = stream.readline().decode("utf-8-sig", errors="replace")
            headers.append(deduplicate_column_names(line.rstrip("\r\n").split("\t")))
        return pa.array(headers, pa.list_(pa.string()))

    files = _scan(spark, folder, pattern, format="binaryFile")
    return files.select(
        "_metadata.file_path", read_column_names(_source_file_path()).alias("names")
    )


def _source_file_path() -> Column:
    """Return the URL-decoded path of a row's source file."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def _scan(
    spark: SparkSession, folder: str, pattern: str, **options: object
) -> DataFrame:
    """Load matching files from all carts. The glob includes carts Spark would treat as hidden."""
    input_path = folder if Storage(spark).is_empty(folder) else f"{folder}/*"
    return spark.read.load(
        input_path, recursiveFileLookup=True, pathGlobFilter=pattern, **options
    )


def _clean_field(field: Column) -> Column:
    """Strip the trailing CR left by CRLF line endings and convert empty strings to null."""
    return nullif(rtrim(field, lit("\r")), lit(""))


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
