"""Test that counts are packed before the shuffle that groups them into matrix rows."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from countscape.functions.packed_lists import pack_lists, unpacked_lists
from countscape.functions.vectors import to_ragged_list_array
from countscape.operators.matrix import COUNTS_PER_BATCH, CountMatrix
from tests.disk_use import get_shuffle_write_bytes

N_GENES = 1000
GENES = [str(idx) for idx in range(N_GENES)]


def test_shuffle_writes_under_three_bytes_per_count(spark):
    columns = f"md5(string(id div {N_GENES})) id", f"string(id % {N_GENES}) gene_id"
    counts = spark.range(1000 * N_GENES).selectExpr(
        *columns, "int(exp(9 * rand(0))) counts"
    )
    matrix = CountMatrix.from_counts(counts, GENES)
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(matrix.dense_counts().toArrow()) == 1000
    assert get_shuffle_write_bytes(spark) - bytes_before < 3 * 1000 * N_GENES


def test_interleaved_rows_with_duplicate_keys_are_summed(spark):
    n_rows = 3 * COUNTS_PER_BATCH // 2
    columns = "nullif(string(id % 3), '0') id", f"string(id div 3 % {N_GENES}) gene_id"
    counts = spark.range(n_rows, numPartitions=1).selectExpr(
        *columns, "id - 400000 counts"
    )
    expected_sums = (np.arange(n_rows) - 400_000).reshape(-1, N_GENES, 3).sum(axis=0)
    actual = dict(CountMatrix.from_counts(counts, GENES).dense_counts().collect())
    assert actual == dict(zip([None, "1", "2"], expected_sums.T.tolist()))


@given(st.lists(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)))))
def test_pack_lists_round_trips_int64_values(rows):
    chunks = sum(rows, [])
    lengths = np.array(list(map(len, chunks)), np.int64)
    packed = pack_lists(np.array(sum(chunks, []), np.int64), lengths)
    unpacked = unpacked_lists(to_ragged_list_array(packed, list(map(len, rows))))
    assert unpacked.to_pylist() == [sum(row, []) for row in rows]
