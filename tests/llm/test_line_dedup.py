"""Tests line deduplication against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from countscape.llm import edit_join, line_dedup, queries
from countscape.llm.edit_distance import edit_similarity
from countscape.llm.line_dedup import extract_line_grams, normalize
from countscape.llm.sieve import BloomFilter, might_contain
from countscape.llm.words import hash_words
from countscape.session import (
    ROWS_PER_PARTITION,
    eager_shuffle_cleanup,
    sized_shuffle_partitions,
    materialize,
)
from tests import brute_force, disk_use
from tests.comparison import assert_rows_equal
from tests.llm import corpora


def compute_edit_similarity(left: list, right: list) -> float:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    max_length = max(len(left), len(right), 1)
    return (max_length - row[-1]) / max_length


def find_similar_pairs(lines: list[list]) -> list[tuple[int, int]]:
    """Return all index pairs with edit similarity >= 0.8, pruning only on word overlap."""
    lengths, postings, pairs = np.array(list(map(len, lines))), defaultdict(list), []
    for i, line in enumerate(lines):
        for word, count in Counter(line).items():
            for occurrence in range(count):
                postings[word, occurrence].append(i)
    postings = {key: np.array(line_ids) for key, line_ids in postings.items()}
    for i, line in enumerate(lines):
        line_postings = [
            postings[word, k]
            for word, count in Counter(line).items()
            for k in range(count)
        ]
        overlap = np.bincount(np.concatenate(line_postings))[:i] / np.maximum(
            lengths[:i], len(line)
        )
        candidates = np.flatnonzero(overlap >= 0.8).tolist()
        pairs += [
            (i, j) for j in candidates if compute_edit_similarity(line, lines[j]) >= 0.8
        ]
    return pairs


def compute_expected_texts(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, deduplicated text, line count, removed count) rows. IDs must be unique."""
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.encode().split(b"\n")):
            first_seen.setdefault(
                b" ".join(normalize(line).split()), (doc_id, line_number)
            )
    lines = list(filter(None, first_seen))
    edges = find_similar_pairs([line.split() for line in lines])
    representatives = {
        first_seen[lines[i]]
        for i in brute_force.find_connected_components(
            range(len(lines)), edges
        ).values()
    }
    expected = []
    for doc_id, text in rows:
        doc_lines = text.split("\n")
        retained = [
            line
            for line_number, line in enumerate(doc_lines)
            if (doc_id, line_number) in representatives
            or not normalize(line.encode()).split()
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained),
                len(doc_lines) if text else 0,
                len(doc_lines) - len(retained),
            )
        )
    return expected


def test_deduplicated_lines_matches_brute_force(spark, medium_data):
    result = queries.deduplicated_lines(spark, medium_data)
    assert_rows_equal(result, compute_expected_texts(corpora.read(medium_data)))


def test_removes_near_duplicates_but_keeps_lines_with_reordered_words(spark):
    words = corpora.words(1, 300)
    edited = " ".join(["new", *words[:99], *words[100:]])
    reordered = " ".join(sorted(words))
    rows = [
        (2, f"{edited}\n{reordered}\n\n-- --\nCOPYRIGHT “2024” — ÉTÉ!\nown\nOwn.\r"),
        (1, f"{' '.join(words)}\n\n-- --\nCopyright 1999, été"),
    ]
    expected = [(1, rows[1][1], 4, []), (2, f"{reordered}\n\n-- --\nown", 7, [0, 4, 6])]
    assert_rows_equal(
        line_dedup.remove_repeated_lines(corpora.frame(spark, rows)), expected
    )


def test_removes_copies_with_every_fifth_word_changed_at_any_length(spark):
    rows = []
    for n_words in (5, 10, 15, 50, 200):
        words = corpora.words(n_words, n_words)
        edited = ["substituted" if i % 5 == 2 else word for i, word in enumerate(words)]
        rows += [(n_words, " ".join(words)), (1000 + n_words, " ".join(edited))]
    deduplicated = line_dedup.drop_repeated_lines(corpora.frame(spark, rows))
    assert_rows_equal(deduplicated.select("doc_id", "text"), rows[::2])


def test_skewed_buckets_with_multiple_clusters_miss_no_matches(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "ROWS_PER_SLICE", 8)
    monkeypatch.setattr(edit_join, "WORDS_PER_SHARD", 500)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(4, 11)))) for i in range(400)]
    assert_rows_equal(
        line_dedup.remove_repeated_lines(corpora.frame(spark, rows)).select(
            "doc_id", "text"
        ),
        [row[:2] for row in compute_expected_texts(rows)],
    )


@pytest.mark.parametrize("n_known", [3, 1000])
def test_lines_at_the_similarity_threshold_share_a_prefix_gram(n_known):
    rng = random.Random(2)
    vocabulary = corpora.words(5, n_known)
    for _ in range(1000):
        original = rng.choices(vocabulary, k=rng.randint(1, 30))
        edited = list(original)
        for _ in range(rng.randint(0, 8)):
            i = rng.randint(0, len(edited))
            edited[i : i + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        if similarity := compute_edit_similarity(original, edited):
            texts = (" ".join(words).encode() for words in (original, edited))
            assert np.intersect1d(
                *(extract_line_grams([text], similarity)[1] for text in texts)
            ).size


def test_large_near_duplicate_cluster_keeps_only_first_line(spark):
    words = corpora.words(2, 400)
    edits = enumerate(corpora.words(3, 2500))
    rows = [
        (i, " ".join([*words[: i % 400], edit, *words[i % 400 :]])) for i, edit in edits
    ]
    assert_rows_equal(
        line_dedup.drop_repeated_lines(corpora.frame(spark, rows)).select("doc_id"),
        [(0,)],
    )


def test_dissimilar_repetitive_lines_are_pruned_before_verification(spark, monkeypatch):
    original_verify = edit_join._verified
    candidate_counts = []

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(edit_join, "_verified", count_and_verify)
    # Synthetic repetitive lines that all share the same first half.
    suffix_words = sorted(set(corpora.words(6, 100)))
    rows = [
        (i, "everywhere " * 20 + f"{word} " * 20) for i, word in enumerate(suffix_words)
    ]
    deduplicated = line_dedup.drop_repeated_lines(corpora.frame(spark, rows))
    assert_rows_equal(deduplicated.select("doc_id", "text"), rows)
    assert sum(candidate_counts) < len(rows)


def test_shuffle_blocks_use_about_ten_bytes_per_gram():
    ids, grams, n_words = extract_line_grams(
        [" ".join(corpora.words(7, 5000)).encode()], 0.8
    )
    blocks = edit_join.pack_gram_blocks(ids, grams, n_words, n_shards=3)
    assert sum(block.nbytes for block in blocks) < 10.5 * len(grams)


def test_lines_that_only_share_phrases_are_not_shuffled_in_pairs(spark):
    # Synthetic lines of common phrases: each shares buckets with many lines but is similar to almost none.
    rng = random.Random(3)
    phrases = [" ".join(corpora.words(100 + i, 6)) for i in range(3000)]
    rows = [(i, " ".join(rng.sample(phrases, 5))) for i in range(6000)]
    bytes_before = disk_use.get_shuffle_write_bytes(spark)
    deduplicated = line_dedup.drop_repeated_lines(corpora.frame(spark, rows))
    assert disk_use.get_shuffle_write_bytes(spark) - bytes_before < 1200 * len(rows)
    assert_rows_equal(deduplicated.select("doc_id", "text"), rows)


def test_unique_lines_are_not_shuffled_as_individual_rows(spark):
    # Synthetic lines of random letters.
    rng = random.Random(4)
    lines = ["".join(rng.choices("abcdefghij", k=20)) for _ in range(20_000)]
    documents = corpora.frame(
        spark, [(i, "\n".join(lines[i::100])) for i in range(100)]
    )
    n_rows = disk_use.count_shuffled_rows(
        spark, lambda: line_dedup.remove_repeated_lines(documents)
    )
    assert 0 < n_rows < len(lines) / 10


def test_detects_duplicate_tags_and_collisions_across_partitions(spark):
    ids = [*range(100), *[7] * 50, -1, 8, 9 + 2**40, -1]
    lines = spark.createDataFrame(zip(ids), "id bigint").repartition(5)
    expected = [(7, False), (8, False), (9, True), (2**40 - 1, False)]
    assert_rows_equal(edit_join.find_duplicate_tags(lines, n_shards=20), expected)


def test_group_spanning_partitions_and_batches_keeps_only_first_line(spark):
    document_expr = (
        "named_struct('unnamed', id < 5, 'doc_id', if(id < 5, NULL, -id)) document"
    )
    lines = spark.range(50_000, numPartitions=2).selectExpr(
        "id % 2 component", f"struct({document_expr}, id number) place"
    )
    duplicates = line_dedup._find_duplicates_by_key(lines, ["component"]).select(
        "place.number"
    )
    assert sorted(duplicates.toArrow()["number"].to_pylist()) == list(range(49_998))


def test_shuffle_partitions_scale_with_row_count_and_are_restored(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with sized_shuffle_partitions(spark, 1000 * ROWS_PER_PARTITION):
        assert int(spark.conf.get(key)) >= 1000
    assert spark.conf.get(key) == original_value


def test_shuffle_files_are_cleaned_up_after_materialization(spark):
    files_before = disk_use.list_shuffle_files(spark)
    with eager_shuffle_cleanup(spark):
        materialized, _ = materialize(spark.range(1000).repartition("id"))
    deadline = time.monotonic() + 10
    while (
        disk_use.list_shuffle_files(spark) - files_before
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not disk_use.list_shuffle_files(spark) - files_before
    assert materialized.count() == 1000


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_no_tile_spans_two_batches(tiles, batch_size):
    batches = pa.table({"tile": pa.array(tiles, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["tile"].to_pylist() for batch in edit_join._rebatch_by_tile(batches)
    ]
    assert sum(rebatched, []) == tiles
    assert sum(len(set(batch_tiles)) for batch_tiles in rebatched) == len(set(tiles))


def test_tag_collisions_and_mixed_sketch_widths_miss_no_matches(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "_TAG_MASK", 3)
    rows = []
    for n_words in (*range(10, 30), 129, 257, 513):
        words = corpora.words(n_words, n_words)
        rows += [
            (n_words, " ".join(words)),
            (1000 + n_words, " ".join(words[n_words // 5 :])),
        ]
    deduplicated = line_dedup.drop_repeated_lines(corpora.frame(spark, rows))
    assert_rows_equal(deduplicated.select("doc_id", "text"), rows[::2])


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    edge_cases = corpora.make_edge_case_documents()
    documents = corpora.frame(spark, [*edge_cases, (None, "One\n"), (950, "ONE\ntwo")])
    deduplicated = line_dedup.drop_repeated_lines(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [*edge_cases, (950, "two")]
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.remove_repeated_lines(corpora.frame(spark, [])).collect() == []


@given(*[st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=80)] * 2)
def test_bit_parallel_edit_similarity_matches_dynamic_programming(left, right):
    similarities = {
        edit_similarity(left, right, band_words) for band_words in (1, 7, 100)
    }
    assert similarities == {compute_edit_similarity(left, right)}


def test_edit_similarity_is_exact_across_multiple_bands():
    words = [word.encode() for word in corpora.words(4, 30_000)]
    assert edit_similarity(words, [b"new", *words[:-1]]) == 29_998 / 30_000


@given(st.lists(st.text("ab", min_size=1, max_size=40)))
def test_word_hashes_match_only_for_equal_words(words):
    text = "  ".join(words * 2).encode()
    starts, hashes = hash_words(text)
    assert [text[start:].split()[0].decode() for start in starts] == words * 2
    assert len(set(zip(words * 2, hashes))) == len(set(hashes)) == len(set(words))


def test_accented_letters_are_hashed_without_decoding_the_text(monkeypatch):
    expected = line_dedup.compute_line_signatures(
        ["über 00 straßen\nécole du soir".encode()]
    )
    monkeypatch.setattr(line_dedup.corpus, "decoded", pytest.fail)
    assert (
        line_dedup.compute_line_signatures(["Über 12 Straßen!\nÉcole du soir".encode()])
        == expected
    )


# Synthetic text fragments, including invalid UTF-8.
BYTE_FRAGMENTS = st.binary(max_size=3) | st.text("aZ7.\n ÄßΣİȺ«—中", max_size=6).map(
    str.encode
)


@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join)), st.integers(0, 2000))
def test_batch_normalization_matches_per_text_normalization(texts, n_ascii):
    texts = [*texts, b"A" * n_ascii]
    assert line_dedup.normalize_all(texts) == [
        normalize(text) + b"\n" for text in texts
    ]


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_bucket_sort_is_stable_for_small_and_large_keys(buckets):
    values, indices = edit_join._stable_sort_with_indices(np.array(buckets, np.int64))
    assert list(zip(values, indices)) == sorted(zip(buckets, range(len(buckets))))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(20_000), xxhash64("id"), 20_000)
    df = spark.range(100_000).withColumn("hash", xxhash64("id"))
    matched_ids = {row.id for row in bloom_filter.keep(df, col("hash")).collect()}
    assert set(range(20_000)) <= matched_ids and len(matched_ids) < 20_100
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert (
        set(np.flatnonzero(might_contain(bloom_filter.to_numpy(), hashes)).tolist())
        == matched_ids
    )
