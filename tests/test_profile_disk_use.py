"""Test that storing and shuffling map profiles as packed counts is lossless."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countscape.functions.packed_vectors import pack_vector
from countscape.functions.vectors import to_matrix
from countscape.operators.matrix import CountMatrix
from countscape.session import checkpoint, get_shared_folder
from tests.disk_use import get_shuffle_write_bytes


def make_random_matrix(spark, n_samples: int, n_genes: int) -> CountMatrix:
    """Generate counts spanning four orders of magnitude, with zero variance in the first sample."""
    counts = spark.range(n_samples * n_genes).selectExpr(
        f"md5(string(id div {n_genes})) id",
        f"string(id % {n_genes}) gene_id",
        f"if(id < {n_genes}, 7, int(exp(9 * rand(0)))) counts",
    )
    matrix = CountMatrix.from_counts(counts)
    return CountMatrix(checkpoint(matrix.sparse_rows), matrix.genes)


def list_block_files(spark) -> set[Path]:
    return set(
        Path(urlparse(get_shared_folder(spark)).path).glob("blocks-*/*/*.parquet")
    )


def get_disk_usage_bytes(spark) -> int:
    return get_shuffle_write_bytes(spark) + sum(
        file.stat().st_size for file in list_block_files(spark)
    )


@given(st.lists(st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_vector_unpacking_is_bit_exact_for_int64_counts(values):
    counts = np.array(values, np.int64)
    actual = to_matrix(pa.array([pack_vector(counts, counts.mean(), 0.3)]))
    assert actual.tobytes() == ((counts - counts.mean()) / 0.3).tobytes()
