"""Vectorized hashing of the words in a block of text, without a Python object per word."""

from __future__ import annotations

import numpy as np

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's offset and 64-bit hash, splitting on spaces and control characters."""
    padded = b" " + text + b" " * 8
    in_word = np.frombuffer(padded, np.uint8) > ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    # A sliding 8-byte window at each offset. Most words fit in a single window.
    windows = np.ndarray(len(text), "<u8", padded, offset=1, strides=(1,))

    def read_chunks(chunk_starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        values = windows[chunk_starts]
        values &= _LOW_BYTE_MASKS.take(n_bytes, mode="clip")
        return values

    hashes = read_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] += mix64(
        read_chunks(starts[long_words] + 8, lengths[long_words] - 8)
    )
    long_words = long_words[lengths[long_words] > 16]
    n_tail_chunks = (lengths[long_words] - 9) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    tail_starts = n_tail_chunks.cumsum() - n_tail_chunks
    offsets = 8 * (2 + _positions(tail_starts, len(word_idx)))
    tail_chunks = read_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets)
    hashes[long_words] += hash_sequences(tail_chunks + _GOLDEN_RATIO, tail_starts)
    return starts, mix64(hashes)


def hash_sequences(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each non-empty segment of `values`, split at `starts`."""
    salted = _positions(starts, len(values)).view(np.uint64)
    salted *= _GOLDEN_RATIO
    salted += values
    return np.add.reduceat(mix64(salted), starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    mixed = values >> 30
    mixed ^= values
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def _positions(starts: np.ndarray, total_length: int) -> np.ndarray:
    positions = np.arange(total_length)
    positions -= np.repeat(starts, np.diff(starts, append=total_length))
    return positions
