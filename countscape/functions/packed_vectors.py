"""Binary encoding for standardized counts, using a third of the disk space of doubles.

A packed vector stores its mean, standard deviation and counts. Counts are split into byte planes,
least significant first, so that the many zero bytes are contiguous and compress well.
Unpacking reapplies the standardization and produces bit-identical doubles.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

# Header fields: mean, standard deviation and number of counts.
_HEADER_FORMAT = "<ddi"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def pack_vector(counts: np.ndarray, mean: float, stddev: float) -> bytes:
    """Encode the standardized vector `(counts - mean) / stddev` as bytes."""
    unsigned = counts.astype("<u8")
    n_bytes = (int(unsigned.max()).bit_length() + 7) // 8
    planes = unsigned.view(np.uint8).reshape(-1, 8).T[:n_bytes]
    return struct.pack(_HEADER_FORMAT, mean, stddev, len(counts)) + planes.tobytes()


def unpack_vectors(column: pa.Array) -> np.ndarray:
    """Decode a non-empty column of equal-length packed vectors into a matrix."""
    matrix = np.empty(
        (len(column), struct.unpack_from(_HEADER_FORMAT, column[0].as_buffer())[-1])
    )
    for row, packed in zip(matrix, column):
        data = packed.as_buffer()
        mean, stddev, width = struct.unpack_from(_HEADER_FORMAT, data)
        counts = np.zeros(width, "<i8")
        for i, plane in enumerate(
            np.frombuffer(data, np.uint8)[_HEADER_BYTES:].reshape(-1, width)
        ):
            counts.view(np.uint8)[i::8] = plane
        np.subtract(counts, mean, out=row)
        row /= stddev
    return matrix
