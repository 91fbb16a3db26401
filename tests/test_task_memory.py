"""Tests that task memory usage, excluding the input, stays bounded regardless of batch size."""

from __future__ import annotations

import tracemalloc
from collections import deque
from collections.abc import Iterator
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from countscape.functions.vectors import to_list_array
from countscape.operators import kmeans
from countscape.operators.label_tests import kruskal_wallis
from countscape.operators.matrix import CountMatrix

N_SAMPLES, N_GENES = 4000, 1000
GENES = [f"g{i:04}" for i in range(N_GENES)]
MAX_PEAK_BYTES = 24 * 1024 * 1024


def measure_peak_bytes(results: Iterator) -> int:
    tracemalloc.start()
    try:
        deque(results, maxlen=0)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def capture_task_functions(monkeypatch, df) -> list:
    """Patch `mapInArrow` and return a list that records each function passed to it."""
    task_functions = []
    original_map_in_arrow = type(df).mapInArrow

    def record_and_map(self, func, schema):
        task_functions.append(func)
        return original_map_in_arrow(self, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", record_and_map)
    return task_functions


def make_single_sample_matrix(spark) -> CountMatrix:
    return CountMatrix(
        spark.sql("SELECT 'a' id, array(0) positions, array(1L) counts"), GENES
    )


def make_sequential_counts() -> np.ndarray:
    return np.tile(np.arange(N_GENES), (N_SAMPLES, 1))


def test_kruskal_wallis_block_splitting_uses_bounded_memory(spark, monkeypatch):
    labels = spark.sql("SELECT 'a' id, 'p' project_id, 'x' race")
    task_functions = capture_task_functions(monkeypatch, labels)
    kruskal_wallis(make_single_sample_matrix(spark), labels, ["race"])
    row = {"project_id": "p", "groups": [1], "n_ids": N_SAMPLES}
    batch = pa.RecordBatch.from_pylist([row] * N_SAMPLES)
    batch = batch.append_column("shares", to_list_array(make_sequential_counts() / 1e6))
    assert measure_peak_bytes(task_functions[-1]([batch])) < MAX_PEAK_BYTES


def test_dense_rows_uses_bounded_memory(spark, monkeypatch):
    matrix = make_single_sample_matrix(spark)
    task_functions = capture_task_functions(monkeypatch, matrix.sparse_rows)
    matrix.dense_rows()
    list_array = to_list_array(make_sequential_counts())
    batch = pa.record_batch(
        {"id": ["a"] * N_SAMPLES, "positions": list_array, "counts": list_array}
    )
    assert measure_peak_bytes(task_functions[-1]([batch])) < MAX_PEAK_BYTES


def test_cluster_assignment_uses_bounded_memory(spark, monkeypatch):
    udf_decorator = Mock()
    monkeypatch.setattr(kmeans.F, "arrow_udf", Mock(return_value=udf_decorator))
    kmeans._assign_clusters(Mock(spark=spark), np.eye(16, N_GENES), np.eye(16, N_GENES))
    (assign,) = udf_decorator.call_args.args
    assert (
        measure_peak_bytes(map(assign, [to_list_array(make_sequential_counts() / 1e3)]))
        < MAX_PEAK_BYTES
    )
