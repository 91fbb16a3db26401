"""Word-level edit similarity using Myers' bit-parallel edit distance algorithm (1999)."""

from __future__ import annotations

import operator
from itertools import takewhile

BAND_WORDS = 8192


def edit_similarity(
    first: list[bytes], second: list[bytes], band_words: int = BAND_WORDS
) -> float:
    """Return 1 - (word-level Levenshtein distance / length of the longer list).

    The distance matrix is computed in bands of `band_words` rows to keep memory low on long inputs.
    """
    max_length = max(len(first), len(second), 1)
    for _ in ("start", "end"):
        n_common = sum(takewhile(bool, map(operator.eq, first, second)))
        first = first[n_common:][::-1]
        second = second[n_common:][::-1]
    if len(first) <= band_words:
        return (max_length - _single_band_distance(first, second)) / max_length
    deltas = [1] * len(second)
    for start in range(0, len(first), band_words):
        deltas = _compute_band_deltas(first[start : start + band_words], second, deltas)
    return (max_length - len(first) - sum(deltas)) / max_length


def _build_match_masks(rows: list[bytes]) -> dict[bytes, int]:
    match_masks: dict[bytes, int] = {}
    for row, word in enumerate(rows):
        match_masks[word] = match_masks.get(word, 0) | 1 << row
    return match_masks


def _single_band_distance(rows: list[bytes], columns: list[bytes]) -> int:
    """Return the edit distance when one band covers the whole matrix.

    Uses the same recurrence and notation as `_compute_band_deltas`, but reads only the last column.
    """
    row_mask = (1 << len(rows)) - 1
    vp, vn = row_mask, 0
    for matches in map(_build_match_masks(rows).get, columns):
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn if matches else vn
        hp = (vn | row_mask ^ (d0 | vp)) << 1 | 1
        vp = ((vp & d0) << 1 | row_mask ^ (d0 | hp)) & row_mask
        vn = hp & d0 & row_mask
    return len(columns) + vp.bit_count() - vn.bit_count()


def _compute_band_deltas(
    rows: list[bytes], columns: list[bytes], prev_deltas: list[int]
) -> list[int]:
    """Return the horizontal deltas of the band's last row, given those of the row above the band.

    The bit vectors use the standard notation: `vp` and `vn` mark positive and negative vertical
    deltas in the current column, `hp` and `hn` mark horizontal ones, and `d0` marks zero diagonal
    deltas.
    """
    match_masks = _build_match_masks(rows)
    row_mask = (1 << len(rows)) - 1
    last_row = len(rows) - 1
    vp, vn, deltas = row_mask, 0, []
    for word, delta in zip(columns, prev_deltas):
        matches = match_masks.get(word, 0) | vn | (delta < 0)
        d0 = (((matches & vp) + vp) ^ vp) | matches
        hp, hn = vn | ~(d0 | vp), vp & d0
        deltas.append((hp >> last_row & 1) - (hn >> last_row & 1))
        hp = hp << 1 | (delta > 0)
        hn = hn << 1 | (delta < 0)
        vp = (hn | ~(d0 | hp)) & row_mask
        vn = hp & d0 & row_mask
    return deltas
