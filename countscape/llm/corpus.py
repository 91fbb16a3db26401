"""Shared helpers for corpus operators: table loading, document keys and text batching.

A *documents* table has an integer `doc_id` and a `text` column. Operators ignore all other columns,
regardless of name, and operators that filter documents pass them through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1024 * 1024

_SAMPLE_HASH_RANGE = 1 << 48


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8, using replacement characters for invalid bytes so the task does not fail."""
    return text.decode(errors="replace")


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text count as one document. Keys sort by id, nulls last.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the `document` key, nesting the input columns in `row` to avoid name collisions."""
    return documents.select(document_key().alias("document"), struct("*").alias("row"))


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` rows deterministically by a hash of `key`; keep all rows if they fit."""
    # Without this filter, every task would send `size` rows to the final top-k task.
    candidates = df.where(is_sample_candidate(key, size, df.count()))
    return candidates.orderBy(_sample_hash(key), key).limit(size)


def is_sample_candidate(key: str, size: int, n_rows: int) -> Column:
    """Flag about `2 * size` of the `n_rows` rows as candidates for `bounded_sample`."""
    return _sample_hash(key) < _SAMPLE_HASH_RANGE * 2 * size / max(n_rows, 1)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `n_bytes` of `column`, to bound task memory usage."""
    for batch in batches:
        for start, end in _chunk_bounds(batch[column], n_bytes):
            yield batch.slice(start, end - start)


def map_texts(
    func: Callable[[list[bytes]], Any], return_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF of `return_type`, on about 1 MiB of whole texts per call."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        chunk_results = [
            pa.array(func(texts[start:end].to_pylist()), arrow_type)
            for start, end in _chunk_bounds(texts, CHUNK_BYTES)
        ]
        return pa.chunked_array(chunk_results, arrow_type).combine_chunks()

    return map_texts_udf(text)


def _sample_hash(key: str) -> Column:
    return pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))


def _chunk_bounds(texts: pa.Array, n_bytes: int) -> Iterator[tuple[int, int]]:
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(texts)])
