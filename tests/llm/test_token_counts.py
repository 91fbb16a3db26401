"""Tests that scanning token files for separators recovers the original document lengths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from countscape.llm.token_counts import count_tokens
from countscape.sources.files import list_files
from tests.comparison import assert_rows_equal

SEPARATOR = 2

# The separator's byte pattern appears, unaligned, across the boundary between these token IDs.
FILLER = [0x0201, 0x0100]


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 8), (">u4", 100_000)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_type, block_tokens):
    files = {
        "ends.bin": ([0, 6, 7, 0, 0, 45, 1], 0),
        "deep/_tail.bin": ([3, 20], 19),
        "no separator.bin": ([], 17),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, tail_length) in files.items():
        token_ids = []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(token_ids), length, True))
            token_ids += [*np.resize(FILLER, length), SEPARATOR]
        if tail_length:
            expected.append((name, len(lengths), len(token_ids), tail_length, False))
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            np.array([*token_ids, *[7] * tail_length], id_type).tobytes()
        )
    listing = list_files(spark, str(tmp_path))
    assert_rows_equal(count_tokens(listing, SEPARATOR, id_type, block_tokens), expected)


def test_handles_truncated_token_ids_and_listing_edge_cases(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(
        np.array([5, SEPARATOR], "<u2").tobytes() + b"\x02"
    )
    listing = list_files(spark, str(tmp_path)).withColumns(
        {"first": lit(1), "ends": lit(1)}
    )
    null_listings = [
        listing.withColumn(name, lit(None)) for name in ("path", "size", "location")
    ]
    dirty_listing = (
        listing.union(listing)
        .union(null_listings[0])
        .union(null_listings[1])
        .union(null_listings[2])
    )
    assert_rows_equal(
        count_tokens(dirty_listing, SEPARATOR), [("cut.bin", 0, 0, 1, True)]
    )


def test_empty_listing_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_files(spark, str(tmp_path)), SEPARATOR).collect() == []


def test_rejects_separator_out_of_range_for_id_type(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(list_files(spark, str(tmp_path / "none")), 70_000)
