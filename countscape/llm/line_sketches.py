"""Compact line sketches that prune most pairs below an edit similarity, with no false negatives.

Substituting a word flips at most two sketch bits; inserting one flips one bit and adds length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countscape.functions.vectors import MAX_STRIP_ELEMENTS, iter_chunks
from countscape.llm.words import mix64

SKETCH_LONGS = 4
PAIRS_PER_BATCH = 32 * 1024

# Lines with more words than this saturate the base sketch, so they also get a wide sketch.
LONG_LINE_WORDS = 128
WORDS_PER_WIDE_LONG = 32

# Tolerance added to bounds so that rounding never excludes a pair exactly at the threshold.
EPSILON = 1e-6


def compute_sketches(word_hashes: np.ndarray, n_words: np.ndarray) -> pa.BinaryArray:
    """Compute a parity bitmap for each line, in which every word flips one bit.

    Long lines get a second, *wide* bitmap appended, sized to a power of two based on word count.
    """
    word_hashes = _hash_word_occurrences(word_hashes, n_words)
    is_long = n_words > LONG_LINE_WORDS
    n_wide = is_long * (2 ** np.ceil(np.log2(n_words / WORDS_PER_WIDE_LONG))).astype(
        np.int64
    )
    offsets = np.r_[0, np.cumsum(SKETCH_LONGS + n_wide)]
    flip_counts = np.zeros(64 * offsets[-1], np.uint8)

    def flip_bits(sketch_starts: np.ndarray, bits: np.ndarray) -> None:
        np.add.at(flip_counts, 64 * sketch_starts + bits, np.uint8(1))

    flip_bits(
        np.repeat(offsets[:-1], n_words),
        (word_hashes & (64 * SKETCH_LONGS - 1)).view(np.int64),
    )
    line_indices = np.repeat(np.flatnonzero(is_long), n_words[is_long])
    high_bits = (word_hashes[np.repeat(is_long, n_words)] >> 32).view(np.int64)
    flip_bits(
        offsets[line_indices] + SKETCH_LONGS,
        high_bits & (64 * n_wide[line_indices] - 1),
    )
    values = np.packbits(flip_counts & 1, bitorder="little")
    buffers = [None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(n_words), buffers)


class Tiles:
    """Lines sorted by `tile` and `n_words`, to be compared by `sketch` within each tile."""

    def __init__(self, lines: pa.RecordBatch, min_similarity: float):
        self.n_words = lines["n_words"].to_numpy().astype(np.int64)
        self.n_edits = (self.n_words * (1 - min_similarity) + EPSILON).astype(np.int64)
        self.values = np.frombuffer(
            b"".join(lines["sketch"].to_numpy(False)), np.uint64
        )
        n_longs = pc.binary_length(lines["sketch"]).to_numpy().astype(np.int64) // 8
        self.n_wide = n_longs - SKETCH_LONGS
        self.wide_starts = n_longs.cumsum() - self.n_wide
        self.longs = [
            self.values[self.wide_starts + i] for i in range(-SKETCH_LONGS, 0)
        ]

        # Length filter: each line's candidates within its tile are the rows in [first, end).
        tiles = lines["tile"].to_numpy()
        keys = np.cumsum(tiles != np.roll(tiles, 1)) << 32 | self.n_words
        self.firsts = np.searchsorted(keys, keys - self.n_edits)
        self.ends = np.searchsorted(keys - self.n_edits, keys, "right")

    def next_matches(
        self, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield rows, up to `limit` subsequent candidate matches each, and their 0-based ranks."""
        n_remaining = np.full(len(self.ends), limit)
        for rows, candidates in self._strips(
            np.arange(len(self.ends)) + 1, n_remaining
        ):
            rows, candidates = self._close(rows, candidates)
            ranks = (
                limit
                - n_remaining[rows]
                + np.arange(len(rows))
                - np.searchsorted(rows, rows)
            )
            np.subtract.at(n_remaining, rows, 1)
            within_limit = ranks < limit
            yield rows[within_limit], candidates[within_limit], ranks[within_limit]

    def matches_between(
        self, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all candidate pairs across different `groups`. Group 0 never starts a search."""
        for rows, candidates in self._strips(self.firsts, groups):
            in_lower_group = groups[candidates] < groups[rows]
            rows = rows[in_lower_group]
            candidates = candidates[in_lower_group]
            yield self._close(
                np.minimum(rows, candidates), np.maximum(rows, candidates)
            )

    def _strips(
        self, starts: np.ndarray, quotas: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches pairing each row with those in [start, end) while its quota is positive."""
        rows = np.arange(len(starts))
        while (is_active := (starts < self.ends[rows]) & (quotas[rows] > 0)).any():
            rows, starts = rows[is_active], starts[is_active]
            counts = np.minimum(
                self.ends[rows] - starts, 1 + PAIRS_PER_BATCH // len(rows)
            )
            candidates = np.repeat(
                starts + counts - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            yield np.repeat(rows, counts), candidates
            starts = starts + counts

    def _close(
        self, shorter: np.ndarray, longer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_hamming = 2 * self.n_edits[longer] - (
            self.n_words[longer] - self.n_words[shorter]
        )
        hamming = np.zeros(len(max_hamming), np.int16)
        for column in self.longs:
            hamming += np.bitwise_count(column[shorter] ^ column[longer])
        is_close = hamming <= max_hamming
        to_recheck = np.flatnonzero(is_close)
        to_recheck = to_recheck[self.n_wide[shorter[to_recheck]] > 0]
        size_keys = (
            self.n_wide[shorter[to_recheck]] << 32 | self.n_wide[longer[to_recheck]]
        )
        for size_key in np.unique(size_keys).tolist():
            small_width, large_width = divmod(size_key, 1 << 32)
            for pairs in iter_chunks(
                [to_recheck[size_keys == size_key]], large_width, MAX_STRIP_ELEMENTS
            ):
                # XOR-fold the larger wide sketch down to the size of the smaller one.
                folds = self._wide(longer[pairs], large_width).reshape(
                    len(pairs), -1, small_width
                )
                diff_bits = self._wide(
                    shorter[pairs], small_width
                ) ^ np.bitwise_xor.reduce(folds, axis=1)
                is_close[pairs] = (
                    np.bitwise_count(diff_bits).sum(axis=1) <= max_hamming[pairs]
                )
        return shorter[is_close], longer[is_close]

    def _wide(self, rows: np.ndarray, n_longs: int) -> np.ndarray:
        return self.values[self.wide_starts[rows, None] + np.arange(n_longs)]


def _hash_word_occurrences(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Hash each word with its occurrence index in the line, so that repeats do not cancel out."""
    keys = np.repeat(np.arange(len(n_words), dtype=np.uint64) << 32, n_words)
    keys |= word_hashes >> 32
    keys.sort()
    repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    run_starts = np.maximum.accumulate(
        (repeats - 1) * (np.diff(repeats, prepend=-1) > 1)
    )
    # Spread the retained 32 hash bits back over all 64 bits.
    keys &= 0xFFFFFFFF
    keys *= 2**32 + 1
    keys ^= keys >> 48
    keys[repeats] = mix64(keys[repeats] + (repeats - run_starts).view(np.uint64))
    return keys
