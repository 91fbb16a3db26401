"""Tests winnowing-based decontamination against a SQL join over all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countscape.llm import decontamination, queries, queries_sql
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm import corpora

ITEM = corpora.words(1, 25)


def test_benchmark_overlap_matches_sql(spark, medium_data):
    result = queries.benchmark_overlap(spark, medium_data)
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, medium_data)


def test_repetitive_texts_and_short_items_match_sql(spark, tmp_path):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return "".join(rng.choice(["a ", "A, ", "É_", "É\n"]) for _ in range(n_words))

    documents = [(i, make_text(i)) for i in range(90)] + [(90, None), (91, "a " * 3000)]
    items = [(i, make_text(6 + i)) for i in range(14)]
    items += [
        (20, "a " * 40),
        (21, ""),
        (22, None),
        (23, "é"),
        (3, make_text(12)),
        items[5],
    ]
    data_dir = corpora.write(tmp_path, documents=documents, benchmark=items)
    result = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, data_dir)


@pytest.mark.parametrize("gram_words", [1, 7, 10])
def test_flags_overlap_of_ten_words_but_not_nine(spark, gram_words):
    rows = [(1, f"so {' '.join(ITEM[3:13])} on"), (2, f"so {' '.join(ITEM[3:12])} on")]
    items = corpora.frame(
        spark, [(7, " ".join(ITEM)), (None, " ".join(ITEM))], "benchmark"
    )
    result = decontamination.find_contamination(
        corpora.frame(spark, rows), items, 10, gram_words
    )
    assert_rows_equal(result, [(1, 12, list(range(1, 11)), [7]), (2, 11, [], [])])


def test_only_contaminated_rows_are_dropped(spark):
    edge_cases = corpora.make_edge_case_documents()
    passage = " ".join(ITEM)
    contaminated = [
        (None, passage),
        (907, passage),
        (1, f"{corpora.generate_text(2, 100_000)} {passage}"),
    ]
    documents = corpora.frame(spark, [*edge_cases, *contaminated])
    items = corpora.frame(spark, [(7, passage)], "benchmark")
    result = decontamination.drop_contaminated(documents, items)
    assert result.columns == documents.columns
    assert_rows_equal(result.select("doc_id", "text"), edge_cases)


def test_handles_empty_documents_or_benchmark(spark):
    documents = corpora.frame(spark, [(1, "a")])
    items = documents.withColumnRenamed("doc_id", "item_id")
    assert_rows_equal(
        decontamination.find_contamination(documents, items.limit(0)), [(1, 1, [], [])]
    )
    assert_rows_equal(decontamination.find_contamination(documents.limit(0), items), [])


@given(st.lists(st.integers(0, 3), min_size=10, max_size=60), st.data())
def test_window_fingerprint_is_independent_of_surrounding_text(words, data):
    start = data.draw(st.integers(0, len(words) - 10))
    hashes = np.array(words, np.uint64)
    (position,), (fingerprint,) = decontamination.winnow(
        hashes[start : start + 10], 10, 7
    )
    assert (start + position, fingerprint) in zip(
        *decontamination.winnow(hashes, 10, 7)
    )
