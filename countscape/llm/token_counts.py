"""Document lengths in flat token files: concatenated token ids, delimited by a separator id.

Files are split into blocks, and each block is searched for the separator in one vectorized
comparison, so a single huge file is read by the whole cluster. A prefix scan over one summary row
per block then gives the start offset and ordinal of each block's first document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from countscape.session import checkpoint_with_metrics, materialize, get_task_slots
from countscape.sources.files import BYTES_PER_TASK, TaskFileSystems

BLOCK_TOKENS = 4 * 1024 * 1024


def count_tokens(
    files: DataFrame,
    separator_id: int,
    id_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's path, `ordinal` and `start` in its file, `n_tokens` and `terminated`.

    `files` has path, size and location, as returned by `sources.files.list_files`, and `id_dtype`
    is the NumPy dtype of a token id. `n_tokens` excludes the separator, so consecutive separators
    produce an empty document. Ids after a file's last separator form a document that is not
    `terminated`; a trailing partial id is ignored. Empty files and rows with a null produce no
    documents, and files are deduplicated by location.
    """
    if not 0 <= separator_id <= np.iinfo(id_dtype).max or block_tokens < 1:
        raise ValueError(
            "the separator must fit the id type, and a block must hold a token"
        )
    blocks = _split_into_blocks(files, np.dtype(id_dtype).itemsize, block_tokens)
    scanned, _ = materialize(
        blocks.withColumn("ends", _separator_positions(separator_id, id_dtype))
    )

    preceding_blocks = Window.partitionBy("location").orderBy("first")
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    block_summaries = scanned.select(
        "location",
        "first",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    block_offsets = block_summaries.select(
        "location",
        "first",
        coalesce(F.sum("n_ends").over(preceding_blocks), lit(0)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias("end_before"),
    )

    # Treat end of file as a final boundary. The trailing document is kept only if it is non-empty.
    ends_with_eof = when(
        col("stop") == col("n_ids"), array_append("ends", col("n_ids"))
    )
    boundaries = scanned.join(block_offsets, ["location", "first"]).select(
        "*", posexplode(ends_with_eof.otherwise(col("ends"))).alias("number", "end")
    )
    start = coalesce(get("ends", col("number") - 1), "end_before") + 1
    documents = boundaries.select(
        "path",
        (col("n_before") + col("number")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("n_ids")).alias("terminated"),
    )
    return documents.filter("terminated OR n_tokens > 0")


def _split_into_blocks(
    files: DataFrame, bytes_per_id: int, block_tokens: int
) -> DataFrame:
    """Return each block's token range, `first` to `stop`, partitioned evenly across tasks."""
    n_ids = expr(f"size div {bytes_per_id}").alias("n_ids")
    file_sizes = files.select("path", "location", n_ids).dropna().filter("n_ids > 0")
    file_sizes, total_ids = checkpoint_with_metrics(
        file_sizes.dropDuplicates(["location"]), F.sum("n_ids")
    )
    n_tasks = math.ceil((total_ids or 0) * bytes_per_id / BYTES_PER_TASK)
    block_starts = sequence(lit(0), col("n_ids") - 1, lit(block_tokens))
    return (
        file_sizes.withColumn("first", explode(block_starts))
        .withColumn("stop", least(col("first") + block_tokens, "n_ids"))
        .repartition(
            max(n_tasks, get_task_slots(files.sparkSession)), "location", "first"
        )
    )


def _separator_positions(separator_id: int, id_dtype: str) -> Column:
    bytes_per_id = np.dtype(id_dtype).itemsize

    @arrow_udf("array<bigint>")
    def find_separators(
        locations: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        def iter_positions() -> Iterator[np.ndarray]:
            filesystems = TaskFileSystems()
            blocks = zip(locations.to_pylist(), starts.to_pylist(), stops.to_pylist())
            for location, start, stop in blocks:
                filesystem, path = filesystems.resolve(location)
                with filesystem.open_input_file(path) as file:
                    block = file.read_at(
                        (stop - start) * bytes_per_id, start * bytes_per_id
                    )
                ids = np.frombuffer(block, id_dtype, count=stop - start)
                yield start + np.flatnonzero(ids == separator_id)

        return pa.array(list(iter_positions()), pa.list_(pa.int64()))

    return find_separators("location", "first", "stop")
