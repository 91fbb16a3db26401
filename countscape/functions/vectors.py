"""Conversions between Arrow list columns and numpy matrices, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from countscape.functions.packed_vectors import unpack_vectors

# Tasks work on matrices of about this many numbers (32 MiB) at a time.
MAX_CHUNK_ELEMENTS = 4 * 1024 * 1024

# Work that goes row by row gains nothing from large matrices, and makes many copies of them.
MAX_STRIP_ELEMENTS = 128 * 1024


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists, or packed vectors, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return unpack_vectors(column)
    return column.flatten().to_numpy().reshape(len(column), -1)


def with_plain_features(rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    """Non-empty rows with their `features` as lists, so that repeated work unpacks them once."""
    at = rows.schema.get_field_index("features")
    return rows.set_column(at, "features", to_list_array(to_matrix(rows["features"])))


def to_list_array(matrix: np.ndarray, where: np.ndarray | None = None) -> pa.ListArray:
    """The rows of a matrix as a column of lists; null for the rows that `where` rules out."""
    lists = to_ragged_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
    if where is None or where.all():
        return lists
    return lists.take(pa.array(np.arange(len(matrix)), mask=~where))


def to_ragged_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def iter_chunks(
    batches: Iterable, cells_per_row: int, n_cells: int = MAX_CHUNK_ELEMENTS
) -> Iterator:
    """Slice Arrow batches or arrays so that work of `cells_per_row` numbers a row stays small."""
    step = max(1, n_cells // max(1, cells_per_row))
    for batch in batches:
        for start in range(0, len(batch), step):
            yield batch[start : start + step]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances from each row of `left` to each row of `right`."""
    squares = left @ right.T
    squares *= -2.0
    squares += np.einsum("ij,ij->i", left, left)[:, None]
    squares += np.einsum("ij,ij->i", right, right)
    return np.maximum(squares, 0.0, out=squares)
