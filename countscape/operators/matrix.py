"""The samples-by-genes count matrix, with a gene index shared by all samples.

The matrix stays distributed, one row per sample. Only the gene list is collected to the driver; it
is the length of a single row and does not grow with the cohort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, posexplode
from pyspark.sql.types import StructType

from countscape.functions.packed_lists import pack_lists, unpacked_lists
from countscape.functions.packed_vectors import pack_vector
from countscape.functions.vectors import (
    MAX_STRIP_ELEMENTS,
    to_ragged_list_array,
    iter_chunks,
    to_list_array,
)
from countscape.operators.expression import (
    preaggregate_skewed_ids,
    unpack_samples,
    filter_valid_counts,
)
from countscape.operators.joins import BROADCAST_BYTES
from countscape.operators.ordering import with_position
from countscape.operators.points import Points
from countscape.session import (
    checkpoint_with_metrics,
    create_local_dataframe,
    run_concurrently,
)

MAX_GENES = 1_000_000
COUNTS_PER_BATCH = 250_000


@dataclass(frozen=True)
class CountMatrix:
    """Gene counts stored as sparse (id, positions, counts) rows. Duplicate positions are summed.

    Both arrays hold either integers or binary chunks from `pack_lists`.
    """

    sparse_rows: DataFrame
    genes: list[str]

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        genes: Sequence[str] | None = None,
        max_genes: int = MAX_GENES,
    ) -> CountMatrix:
        """Build a matrix by summing long-format counts per (id, gene), skipping rows with nulls.

        By default, the columns are all genes in code-point order. A dense row must fit in task
        memory, so finding more than `max_genes` raises ValueError. To align with a stored model,
        pass its `genes`; counts for other genes are dropped.
        """
        valid_counts, gene_ids = run_concurrently(
            counts.sparkSession,
            [
                lambda: filter_valid_counts(preaggregate_skewed_ids(counts)),
                lambda: (
                    _collect_gene_ids(counts, max_genes)
                    if genes is None
                    else list(genes)
                ),
            ],
        )
        # Pack first, because Spark's sort-based aggregation would spill with one row per count.
        # Neither column contains nulls, so the two collected lists stay aligned.
        sparse_rows = (
            valid_counts.join(_gene_lookup(counts.sparkSession, gene_ids), "gene_id")
            .transform(_pack_by_id)
            .groupBy("id")
            .agg(collect_list("position"), collect_list("counts"))
            .toDF("id", "positions", "counts")
        )
        return cls(sparse_rows, gene_ids)

    @classmethod
    def from_samples(
        cls, samples: DataFrame, max_genes: int = MAX_GENES
    ) -> CountMatrix:
        """Build the same matrix as `from_counts` from packed samples, without shuffling them."""
        genes = _collect_gene_ids(unpack_samples(samples), max_genes)
        broadcast_genes = samples.sparkSession.sparkContext.broadcast(
            pa.array(genes, pa.string())
        )

        def to_sparse_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(
                batches, len(broadcast_genes.value), MAX_STRIP_ELEMENTS
            ):
                counts = batch["counts_arr"].flatten()
                row_indices = (
                    batch["counts_arr"].value_parent_indices().filter(counts.is_valid())
                )
                lengths = np.bincount(row_indices.to_numpy(), minlength=len(batch))
                gene_ids = batch["gene_id"].flatten().filter(counts.is_valid())
                columns = (
                    pc.index_in(gene_ids, broadcast_genes.value),
                    counts.drop_null(),
                )
                lists = [
                    to_ragged_list_array(column.to_numpy(), lengths)
                    for column in columns
                ]
                rows = pa.record_batch(
                    [batch["id"], *lists], ["id", "positions", "counts"]
                )
                yield rows.filter(lengths > 0)

        packed = samples.select("id", "gene_id", "counts_arr")
        schema = "id string, positions array<int>, counts array<bigint>"
        return cls(packed.mapInArrow(to_sparse_rows, schema), genes)

    def gene_table(self) -> DataFrame:
        return gene_table(self.sparse_rows.sparkSession, self.genes)

    def name_genes(
        self, df: DataFrame, position_col: str = "position", name_col: str = "gene_id"
    ) -> DataFrame:
        """Replace a column of matrix positions with the corresponding gene ids."""
        lookup = _gene_lookup(df.sparkSession, self.genes).toDF(position_col, name_col)
        return df.join(lookup, position_col).drop(position_col)

    def join(self, samples: DataFrame, how: str = "inner") -> CountMatrix:
        """Join `samples` on `id`; its columns are passed through to the dense rows.

        Rows built from long-format counts are already partitioned by id, so only `samples` is shuffled.
        """
        return CountMatrix(self.sparse_rows.join(samples, "id", how), self.genes)

    def map_counts(
        self, func: Callable[[np.ndarray], list[pa.Array]], schema: str
    ) -> DataFrame:
        """Apply `func` to batches of dense counts, passing through id and any joined columns."""
        n_genes = len(self.genes)
        passthrough_schema = self.sparse_rows.drop("positions", "counts").schema
        output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])

        def densify_and_apply(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, n_genes, MAX_STRIP_ELEMENTS):
                positions, values = map(
                    unpacked_lists, (batch["positions"], batch["counts"])
                )
                row_indices = positions.value_parent_indices().to_numpy()
                flat_indices = row_indices * n_genes + positions.flatten().to_numpy()
                counts = np.zeros((len(batch), n_genes), np.int64)
                np.add.at(counts.ravel(), flat_indices, values.flatten().to_numpy())
                columns = [
                    *batch.select(passthrough_schema.names).columns,
                    *func(counts),
                ]
                yield pa.record_batch(columns, output_schema.names)

        return self.sparse_rows.mapInArrow(densify_and_apply, output_schema)

    def dense_counts(self) -> DataFrame:
        """Return id and counts_arr, filling missing genes with 0."""
        return self.map_counts(
            lambda counts: [to_list_array(counts)], "counts_arr array<bigint>"
        )

    def dense_rows(self) -> DataFrame:
        """Return id, counts_arr and norm_counts_arr (z-scores, or null if all counts are equal)."""
        return self.map_counts(
            lambda counts: [to_list_array(counts), _standardize(counts)],
            "counts_arr array<bigint>, norm_counts_arr array<double>",
        )

    def profiles(self, with_counts: bool = False) -> DataFrame:
        """Return id, standardized `features` and optionally counts_arr for non-constant samples."""
        if with_counts:
            df = self.dense_rows().withColumnRenamed("norm_counts_arr", "features")
        else:
            df = self.map_counts(
                lambda counts: [_standardize(counts)], "features array<double>"
            )
        return df.filter(col("features").isNotNull())

    def points(self) -> Points:
        """Materialize the profiles once for reuse by iterative algorithms."""
        return Points.of(self.profiles())

    def packed_points(self) -> Points:
        """Return the points as packed vectors for indexing, which shuffles and writes them all."""
        profiles = self.map_counts(
            lambda counts: [_pack_profiles(counts)], "features binary"
        )
        checkpointed, count = checkpoint_with_metrics(
            profiles.dropna(subset="features"), F.count("*")
        )
        return Points(checkpointed, count, len(self.genes) if count else 0)


def gene_table(spark: SparkSession, genes: Sequence[str]) -> DataFrame:
    """Return the matrix's gene index as (position, gene_id) rows."""
    return create_local_dataframe(
        spark, "position int, gene_id string", list(range(len(genes))), genes
    )


def explode_profiles(profiles: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode profiles to (position, value) rows, for partial aggregation before the shuffle."""
    return profiles.select(
        *keep_cols, posexplode("features").alias("position", "value")
    )


def build_feature_rows(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct (id, label) with its `features` and row index in the feature matrix."""
    labeled = labels.select("id", "label").join(
        profiles.select("id"), "id", "left_semi"
    )
    return (
        with_position(labeled.distinct(), ["id", "label"])
        .join(profiles, "id")
        .select("id", "label", col("position").alias("row_index"), "features")
    )


def _gene_lookup(spark: SparkSession, genes: Sequence[str]) -> DataFrame:
    """Return the gene lookup table, with a broadcast hint if it is within the size threshold."""
    table = gene_table(spark, genes)
    return broadcast(table) if pa.array(genes).nbytes <= BROADCAST_BYTES else table


def _pack_by_id(counts: DataFrame) -> DataFrame:
    """Pack `position` and `counts` into one row per id for each buffered chunk of a partition."""

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["id"].dictionary_encode(null_encoding="encode")
        id_indices = ids.indices.to_numpy()
        order = np.argsort(id_indices, kind="stable")
        lengths = np.bincount(id_indices)
        packed = [
            pack_lists(column.to_numpy()[order], lengths)
            for column in batch.columns[1:]
        ]
        return pa.record_batch([ids.dictionary, *packed], batch.schema.names)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= COUNTS_PER_BATCH:
                yield pack_batch(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield pack_batch(pa.concat_batches(buffer))

    fields = [
        counts.schema["id"],
        *StructType.fromDDL("position binary, counts binary"),
    ]
    return counts.select("id", "position", "counts").mapInArrow(
        pack_partition, StructType(fields)
    )


def _collect_gene_ids(counts: DataFrame, max_genes: int) -> list[str]:
    genes = filter_valid_counts(counts).select("gene_id").distinct()
    gene_rows = genes.orderBy("gene_id").take(max_genes + 1)
    if len(gene_rows) > max_genes:
        raise ValueError(
            f"there are over {max_genes} genes; raise max_genes, or pass those to use"
        )
    return [row.gene_id for row in gene_rows]


def _compute_moments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-row means and standard deviations, and a mask of non-constant rows."""
    means = counts.mean(axis=1)
    sum_squares = np.square(counts - means[:, None]).sum(axis=1)
    has_variance = counts.min(axis=1) < counts.max(axis=1)
    return means, np.sqrt(sum_squares / max(1, counts.shape[1] - 1)), has_variance


def _standardize(counts: np.ndarray) -> pa.Array:
    means, stddevs, has_variance = _compute_moments(counts)
    z_scores = (counts - means[:, None]) / np.where(has_variance, stddevs, 1.0)[:, None]
    return to_list_array(z_scores, where=has_variance)


def _pack_profiles(counts: np.ndarray) -> pa.Array:
    rows = zip(counts, *_compute_moments(counts))
    return pa.array(
        [pack_vector(*row) if has_variance else None for *row, has_variance in rows],
        pa.binary(),
    )
