"""Covariance and correlation between genes, computed as a tiled matrix product.

A self-join of the long table would produce samples x genes x genes rows. Instead, the genes are
split into stripes, and each task multiplies two stripes over one shard of the samples. No task
holds more than one tile of the result. The partial products are summed in square blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    desc,
    floor,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from countscape.functions.statistics import sample_stddev
from countscape.functions.vectors import iter_chunks, to_list_array, to_matrix
from countscape.operators.matrix import CountMatrix, explode_profiles
from countscape.operators.normalization import compute_log_cpm
from countscape.operators.points import Points, sum_arrays
from countscape.session import get_task_slots

# The matrix is shuffled once per stripe, so use the widest stripe that fits a 128 MiB tile.
GENES_PER_STRIPE = 4096
PATCH_GENES = 256
SAMPLES_PER_SHARD = 32_768


def compute_covariances(
    matrix: CountMatrix, stripe_width: int = GENES_PER_STRIPE
) -> DataFrame:
    """Compute the sample covariance across all profiles for each pair with gene_a <= gene_b."""
    points = matrix.points()
    if points.count == 0:
        zeros = array_repeat(lit(0.0), len(matrix.genes)).alias("features")
        points = Points.of(matrix.sparse_rows.limit(1).select("id", zeros))
    mean = points.total(lambda rows: rows.sum(axis=0)) / max(1, points.count)
    cell = col("cell")
    n_columns = col("n_columns")
    pairs = (
        _centered_products(points, mean, np.ones(points.width), stripe_width)
        .select(
            "top", "left", "n_columns", posexplode("values").alias("cell", "product")
        )
        .withColumn("a", (col("top") + floor(cell / n_columns)).cast("int"))
        .withColumn("b", (col("left") + cell % n_columns).cast("int"))
        .filter(col("a") <= col("b"))
    )
    gene_pairs = matrix.name_genes(
        matrix.name_genes(pairs, "a", "gene_a"), "b", "gene_b"
    )
    covariance = try_divide("product", lit(points.count - 1))
    return gene_pairs.select("gene_a", "gene_b", covariance.alias("covariance"))


def find_coexpressed_genes(
    matrix: CountMatrix, n_partners: int = 10, stripe_width: int = GENES_PER_STRIPE
) -> DataFrame:
    """Return each gene's top `n_partners` genes by log-CPM correlation across samples.

    The top candidates are selected within each block and then ranked globally, so the billions of
    pairs in a whole genome are never materialized as rows.
    """
    log_cpm = Points.of(compute_log_cpm(matrix))
    moments = (
        explode_profiles(log_cpm.frame)
        .groupBy("position")
        .agg(avg("value").alias("mean"), sample_stddev("value").alias("deviation"))
        .toArrow()
        .sort_by("position")
    )
    # Correlation is undefined for a zero-variance gene, so mark all of its pairs as NaN.
    norms = moments["deviation"].to_numpy() * math.sqrt(max(0, log_cpm.count - 1))
    scales = 1 / np.where(norms > 0, norms, np.nan)
    rank_window = Window.partitionBy("gene").orderBy(desc("correlation"), "partner")
    ranked = (
        _centered_products(log_cpm, moments["mean"].to_numpy(), scales, stripe_width)
        .mapInArrow(
            partial(_top_partners_per_block, n_partners),
            "gene bigint, partner bigint, correlation double",
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n_partners)
    )
    gene_pairs = matrix.name_genes(
        matrix.name_genes(ranked, "gene"), "partner", "partner_id"
    )
    return gene_pairs.select("gene_id", "partner_id", "rank", "correlation")


def _top_partners_per_block(
    n_partners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top partners within each block, for both its row genes and its column genes."""

    def select_top_partners(
        scores: np.ndarray, gene_offset: int, partner_offset: int
    ) -> pa.RecordBatch:
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n_partners]
        top_scores = np.take_along_axis(scores, order, axis=1)
        is_defined = ~np.isnan(top_scores)
        genes = gene_offset + is_defined.nonzero()[0]
        partners = partner_offset + order[is_defined]
        return pa.record_batch(
            {"gene": genes, "partner": partners, "correlation": top_scores[is_defined]}
        )

    for block in (row for batch in batches for row in batch.to_struct_array()):
        top, left, n_columns = (
            block[name].as_py() for name in ("top", "left", "n_columns")
        )
        scores = block["values"].values.to_numpy().reshape(-1, n_columns).round(6)
        if top == left:
            np.fill_diagonal(scores, np.nan)
        else:
            yield select_top_partners(scores.T, left, top)
        yield select_top_partners(scores, top, left)


def _centered_products(
    points: Points, mean: np.ndarray, scales: np.ndarray, stripe_width: int
) -> DataFrame:
    """Compute the Gram matrix (X^T X) of the centered and scaled points.

    Each row is one block on or above the diagonal: its offset (top, left), n_columns and values.
    """
    width = points.width
    tiles = list(combinations_with_replacement(range(0, width, stripe_width), 2))
    task_slots_per_tile = get_task_slots(points.spark) / max(1, len(tiles))
    n_shards = math.ceil(max(task_slots_per_tile, points.count / SAMPLES_PER_SHARD))
    n_tasks = max(1, len(tiles)) * n_shards

    def split_into_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % n_shards
        for batch in iter_chunks(batches, max(width, 8 * stripe_width)):
            rows = (to_matrix(batch["features"]) - mean) * scales
            for tile_index, (top, left) in enumerate(tiles):
                stripes = [
                    rows[:, start : start + stripe_width]
                    for start in sorted({top, left})
                ]
                yield pa.record_batch(
                    {
                        "task": pa.array([tile_index * n_shards + shard], pa.int32()),
                        "n_rows": [len(rows)],
                        "cells": [np.hstack(stripes).tobytes()],
                    }
                )

    def multiply_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = 0.0
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            top, left = tiles[chunk["task"] // n_shards]
            cells = np.frombuffer(chunk["cells"]).reshape(chunk["n_rows"], -1)
            tile += cells[:, :stripe_width].T @ (
                cells if top == left else cells[:, stripe_width:]
            )
        yield from _split_into_blocks(tile, top, left)

    partial_products = (
        points.frame.select("features")
        .mapInArrow(split_into_stripes, "task int, n_rows bigint, cells binary")
        .repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            multiply_stripes,
            "top bigint, left bigint, n_columns bigint, values array<double>",
        )
    )
    return sum_arrays(partial_products, n_tasks)


def _split_into_blocks(
    tile: np.ndarray, top: int, left: int
) -> Iterator[pa.RecordBatch]:
    for row, column in product(*(range(0, size, PATCH_GENES) for size in tile.shape)):
        if top + row <= left + column:
            block = tile[row : row + PATCH_GENES, column : column + PATCH_GENES]
            yield pa.record_batch(
                {
                    "top": [top + row],
                    "left": [left + column],
                    "n_columns": [block.shape[1]],
                    "values": to_list_array(block.reshape(1, -1)),
                }
            )
