"""A distributed set of fixed-length vectors, with sampling, hashing and aggregation operations."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from countscape.functions.vectors import (
    MAX_STRIP_ELEMENTS,
    to_ragged_list_array,
    iter_chunks,
    to_list_array,
    to_matrix,
    with_plain_features,
)
from countscape.operators.joins import join_lookup
from countscape.session import checkpoint, checkpoint_with_metrics

MAX_SAMPLE_CELLS = 16 * 1024 * 1024
CELLS_PER_CHUNK = 32 * 1024
SUM_FAN_IN = 256


@dataclass(frozen=True)
class Points:
    """A materialized DataFrame of (id, features), with its row count and vector length.

    Features are arrays, or binary values from `pack_vector`. In a task, `to_matrix` reads both.
    """

    frame: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> Points:
        checkpointed_df, count, width = checkpoint_with_metrics(
            df, F.count("*"), F.max(F.size("features"))
        )
        return cls(checkpointed_df, count, width or 0)

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def is_packed(self) -> bool:
        return isinstance(self.frame.schema["features"].dataType, BinaryType)

    def unpacked(self) -> Points:
        """Return the same points with array features, unpacked lazily on every read."""
        if not self.is_packed:
            return self
        width = self.width

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                with_plain_features, iter_chunks(batches, width, MAX_STRIP_ELEMENTS)
            )

        template_df = self.frame.withColumn("features", lit(None).cast("array<double>"))
        return replace(self, frame=self.frame.mapInArrow(unpack, template_df.schema))

    def sample(self, size: int, seed: int) -> np.ndarray:
        """Collect up to `size` vectors, capped at 128 MiB, ordered by a seeded hash of the id."""
        size = min(size, max(1, MAX_SAMPLE_CELLS // max(1, self.width)))
        if self.count == 0:
            return np.empty((0, self.width))
        sample_key = pmod(xxhash64(lit(seed), "id"), 2**40) / 2**40
        # Prefilter so that each task does not have to sort and send `size` vectors of its own.
        candidates_df = self.frame.filter(sample_key < (1.25 * size + 32) / self.count)
        sample_df = (
            candidates_df.orderBy(sample_key, "id").limit(size).select("features")
        )
        return to_matrix(sample_df.toArrow()["features"])

    def digests(self) -> DataFrame:
        """Return each id with its vector's `digest`, which is equal for identical vectors."""
        return self.frame.select(
            "id", vector_digest("features", self.width).alias("digest")
        )

    def originals(self) -> DataFrame:
        """Map each id to its `original`: the smallest id with an identical vector."""
        digests_df = checkpoint(self.digests())
        canonical_ids_df = digests_df.groupBy("digest").agg(
            F.min("id").alias("original")
        )
        return join_lookup(digests_df, canonical_ids_df, "digest").drop("digest")

    def total(self, summarize: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `summarize` to each batch of vectors and sum its flat, fixed-length results.

        Each task sums its own batches. The partial sums are then reduced in chunks across the
        cluster, so only one array is collected to the driver.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                summarize(to_matrix(batch["features"])) for batch in batches
            )
            if isinstance(partial_sum, np.ndarray):
                starts = np.arange(0, len(partial_sum), CELLS_PER_CHUNK)
                lengths = np.diff(starts, append=len(partial_sum))
                yield pa.record_batch(
                    {
                        "start": starts,
                        "values": to_ragged_list_array(partial_sum, lengths),
                    }
                )

        partial_sums_df = (
            self.unpacked()
            .frame.select("features")
            .mapInArrow(sum_partition, "start bigint, values array<double>")
        )
        chunks = (
            sum_arrays(partial_sums_df, self.frame.rdd.getNumPartitions())
            .toArrow()
            .sort_by("start")
        )
        return chunks["values"].combine_chunks().flatten().to_numpy()


def sum_arrays(df: DataFrame, n_partitions: int, fan_in: int = SUM_FAN_IN) -> DataFrame:
    """Sum the `values` arrays element-wise, grouped by all other columns.

    Each of the `n_partitions` partitions must hold at most one array per key. Tree aggregation
    ensures that no task sums more than `fan_in` arrays for a key.
    """

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + to_matrix(batch["values"]).sum(axis=0, keepdims=True)
        yield batch.drop_columns("values").slice(0, 1).append_column(
            "values", to_list_array(total)
        )

    keys = [name for name in df.columns if name != "values"]
    sums_df = df.select(*keys, spark_partition_id().alias("branch"), "values")
    while True:
        n_partitions = max(1, math.ceil(n_partitions / fan_in))
        branches_df = sums_df.withColumn("branch", col("branch") % n_partitions)
        sums_df = branches_df.groupBy(*keys, "branch").applyInArrow(
            sum_group, branches_df.schema.toNullable()
        )
        if n_partitions == 1:
            return sums_df.drop("branch")


def vector_digest(features: Column | str, width: int = 1) -> Column:
    """Return each vector's SHA-256 digest. The vector `width` limits the rows read per chunk."""

    @arrow_udf("binary")
    def digest(vectors: pa.Array) -> pa.Array:
        chunks = map(to_matrix, iter_chunks([vectors], width))
        return pa.array(
            [hashlib.sha256(row).digest() for chunk in chunks for row in chunk]
        )

    return digest(features)


def affine_map(spark: SparkSession, weights: np.ndarray, offsets: np.ndarray) -> Column:
    """Return the column `features @ weights + offsets`, where `weights` has one row per feature."""
    broadcast_weights = spark.sparkContext.broadcast(weights)

    @arrow_udf("array<double>")
    def apply(features: pa.Array) -> pa.Array:
        chunks = iter_chunks([features], len(broadcast_weights.value))
        return to_list_array(
            np.vstack([to_matrix(chunk) @ broadcast_weights.value for chunk in chunks])
            + offsets
        )

    return apply("features")
