"""Tests for SimHash grouping and the pigeonhole join against a brute-force pairwise reference."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from countscape.llm import pigeonhole, queries, simhash
from countscape.session import create_local_dataframe
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.llm import corpora


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[list[int]]:
    fingerprints = np.array(fingerprints, np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    return np.argwhere(np.triu(distances <= max_distance, 1)).tolist()


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(text) for _, text in rows]
    components = brute_force.find_connected_components(
        range(len(rows)), find_near_duplicate_pairs(fingerprints, 4)
    )
    return [
        (row[0], f"{fingerprints[i]:016x}", rows[components[i]][0])
        for i, row in enumerate(rows)
    ]


def make_skewed_fingerprints(n_fingerprints: int, seed: int) -> np.ndarray:
    """Generate fingerprints: a third near one value, a third sharing its low bits, a third random."""
    rng = np.random.default_rng(seed)
    fingerprints = rng.integers(0, 2**64, n_fingerprints, np.uint64)
    flip_masks = (rng.random((n_fingerprints, 64)) < 0.05) @ (
        1 << np.arange(64, dtype=np.uint64)
    )
    variants = [
        fingerprints[0] ^ flip_masks,
        fingerprints[0] ^ fingerprints << 44,
        fingerprints,
    ]
    return np.choose(np.arange(n_fingerprints) % 3, variants)


def make_fingerprint_df(spark, fingerprints: np.ndarray):
    ids = np.arange(len(fingerprints))
    payloads = [bytes([row_id % 5]) for row_id in ids]
    schema = "id bigint, fingerprint bigint, payload binary"
    return create_local_dataframe(
        spark, schema, ids, fingerprints.view(np.int64), payloads
    )


@pytest.fixture(scope="module")
def edited_copies():
    """Build a chain of incrementally edited texts whose first and last match only transitively."""
    words, rows = corpora.words(1, 1500), []
    for i in range(30):
        words[50 * i] = "edited"
        rows.append((100 - i, " ".join(words)))
    return [
        *rows,
        (3, rows[0][1].upper().replace("É", "é")),
        *corpora.make_edge_case_documents(),
    ]


def test_near_duplicate_query_matches_brute_force(spark, medium_data):
    result = queries.near_duplicate_documents(spark, medium_data)
    assert_rows_equal(result, compute_expected_groups(corpora.read(medium_data)))


def test_transitive_duplicates_and_edge_cases_match_brute_force(
    spark, edited_copies, tmp_path
):
    data_dir = corpora.write(tmp_path, documents=edited_copies)
    assert_rows_equal(
        queries.near_duplicate_documents(spark, data_dir),
        compute_expected_groups(edited_copies),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = corpora.generate_text(1, 900)
    other_text = corpora.generate_text(2, 900)
    rows = [
        (7, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (None, text),
        (4, other_text),
    ]
    documents = corpora.frame(spark, [*rows, (9, None), (8, ""), (None, "alone")])
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [rows[1], rows[4], (8, ""), (None, "alone")],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(corpora.frame(spark, [])).collect() == []


@pytest.mark.parametrize("verified", [False, True])
def test_clustering_with_skewed_buckets_matches_brute_force(spark, verified):
    fingerprints = make_skewed_fingerprints(450, seed=1)
    pairs = [
        (a, b)
        for a, b in find_near_duplicate_pairs(fingerprints, 4)
        if not verified or a % 5 == b % 5
    ]
    verify = bytes.__eq__ if verified else None
    clusters = pigeonhole.cluster_fingerprints(
        make_fingerprint_df(spark, fingerprints), 450, 4, verify, rows_per_slice=16
    )
    assert_rows_equal(
        clusters.select("id", "component"),
        brute_force.find_connected_components(range(450), pairs).items(),
    )


@pytest.mark.parametrize("per_bucket", [16, 10_000])
def test_candidates_include_all_near_duplicate_fingerprints(spark, per_bucket):
    fingerprints = make_skewed_fingerprints(450, seed=2)
    expected = set(
        fingerprints.view(np.int64)[
            np.ravel(find_near_duplicate_pairs(fingerprints, 5))
        ].tolist()
    )
    candidates = pigeonhole.find_candidate_fingerprints(
        make_fingerprint_df(spark, fingerprints), 450, 5, per_bucket
    )
    actual = {row.fingerprint for row in candidates.collect()}
    assert expected == actual if per_bucket > 450 else expected <= actual


@pytest.mark.parametrize("n_prints", [1, 200, 3000])
def test_has_neighbor_matches_brute_force(n_prints):
    fingerprints = make_skewed_fingerprints(n_prints, seed=3)
    matched_indices = np.flatnonzero(pigeonhole.has_neighbor(fingerprints, 3))
    assert (
        matched_indices.tolist()
        == np.unique(find_near_duplicate_pairs(fingerprints, 3)).tolist()
    )


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**5, 10**8, 10**11])
)
def test_near_duplicates_share_a_bucket_for_any_row_count(differing_bits, n_rows):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(
        mask & diff_mask == 0 for mask in pigeonhole.bucket_masks(n_rows, 4, 1024)
    )
