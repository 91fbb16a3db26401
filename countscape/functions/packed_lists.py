"""Varint encoding for lists of mostly small integers, to reduce sort and shuffle size.

Each byte holds seven bits of a value, least significant first; the eighth is the continuation bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from countscape.functions.vectors import to_ragged_list_array

_BYTE_LIMITS = np.array([128**n_bytes for n_bytes in range(1, 10)], np.uint64)


def pack_lists(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split `values` into consecutive lists of the given lengths and encode each as binary."""
    remaining = values.astype(np.uint64)
    starts = np.r_[0, np.cumsum(1 + np.searchsorted(_BYTE_LIMITS, remaining, "right"))]
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        continuation_indices = np.flatnonzero(remaining > 127)
        data[positions] = remaining
        data[positions[continuation_indices]] |= 128
        remaining = remaining[continuation_indices] >> 7
        positions = positions[continuation_indices] + 1
    offsets = starts[np.r_[0, np.cumsum(lengths)]].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpacked_lists(lists: pa.ListArray) -> pa.ListArray:
    """Decode each list of packed chunks into one integer list. Integer lists pass through."""
    if pa.types.is_integer(lists.type.value_type):
        return lists
    rows = [b"".join(chunks) for chunks in lists.to_pylist()]
    data = np.frombuffer(b"".join(rows), np.uint8)
    end_indices = np.flatnonzero(data < 128)
    values = data[end_indices].astype(np.int64)
    sizes = np.diff(end_indices, prepend=-1)
    for offset in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset)
        values[pending] = (
            values[pending] << 7 | data[end_indices[pending] - offset] & 127
        )
    return to_ragged_list_array(
        values, np.diff(np.searchsorted(end_indices, np.cumsum([0, *map(len, rows)])))
    )
