"""Tests that each pipeline stage removes only the test records that target it."""

from __future__ import annotations

from pyspark.sql.functions import col, length

import corpus_pipeline
from countscape.session import materialize
from tests.comparison import assert_rows_equal
from tests.llm import corpora

PASSAGE = corpora.generate_text(500, 30)
FOOTER = corpora.generate_text(501, 60)
LONG = corpora.words(502, 600)

CLEAN_DOCS = [
    (doc_id, f"{corpora.generate_text(doc_id, 40)}\n{FOOTER}") for doc_id in range(80)
]
# "zorble" is a synthetic stand-in for a toxic term.
TOXIC_DOCS = [
    (doc_id, f"{corpora.generate_text(doc_id, 40)} zorble") for doc_id in range(80, 100)
]
# The rewrapped copy shares all of its shingles with the original, but none of its lines.
REWRAPPED_DOCS = [
    (100, " ".join(LONG)),
    (101, f"{' '.join(LONG[:300])}\n{' '.join(LONG[300:])}"),
]
EDGE_CASE_DOCS = [
    (102, CLEAN_DOCS[3][1]),
    (103, f"{corpora.generate_text(103, 90)} {PASSAGE}"),
    (104, None),
    (105, ""),
]


def test_each_stage_filters_the_previous_stage_output(spark, tmp_path):
    rows = [*CLEAN_DOCS, *TOXIC_DOCS, *REWRAPPED_DOCS, *EDGE_CASE_DOCS]
    labels = [(doc_id, int(doc_id >= 80)) for doc_id in range(95)]
    data_dir = corpora.write(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, PASSAGE)]
    )
    docs = corpora.frame(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes = docs.dtypes
    expected_ids = {doc_id for doc_id, _ in rows}
    removed_by_stage = [set(range(80, 100)), {102}, {101, 105}, {103}]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        docs, _ = materialize(stage(spark, docs, data_dir))
        expected_ids -= removed_ids
        assert docs.dtypes == expected_dtypes
        assert_rows_equal(docs.select("doc_id"), zip(expected_ids))
    assert_rows_equal(
        docs.filter(col("text").contains(FOOTER)).select("doc_id"), [(0,)]
    )
    assert docs.filter("n_chars != length(text)").isEmpty()

    expected = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    packed = corpus_pipeline.run_pipeline(spark, data_dir)
    assert_rows_equal(packed.groupBy("doc_id").sum("length"), expected.collect())


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, corpora.write(tmp_path)).collect() == []
