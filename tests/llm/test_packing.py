"""Tests that sequence packing round-trips every document and respects harmonic size classes."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from countscape.llm import packing, queries
from countscape.llm.tokens import Encoder, vocabulary_path
from tests.comparison import assert_rows_equal
from tests.llm import corpora


@pytest.fixture(scope="module")
def encoder(spark):
    return queries.load_corpus_encoder(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(queries.VOCABULARY_FILE))


def pack_token_ids(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_round_trip(chunks: list, rows: list[tuple], tokenizer: Tokenizer) -> float:
    """Assert that chunks cover documents and sequences with no gaps or overlaps; return the fill ratio."""
    documents = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (4 * chunk.start, 4 * chunk.length) == (
            len(documents[chunk.doc_id]),
            len(chunk.ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        documents[chunk.doc_id] += chunk.ids
    assert documents == {
        doc_id: pack_token_ids(
            *tokenizer.encode(text or "", add_special_tokens=False).ids, 2
        )
        for doc_id, text in rows
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert 4 * chunk.doc_tokens == len(documents[chunk.doc_id])
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 4096
    return sum(sequence_lengths.values()) / len(sequence_lengths) / 4096


def test_corpus_round_trips_with_little_padding(spark, medium_data, tokenizer):
    rows = corpora.read(medium_data)
    chunks = queries.pack_with_checksums(corpora.frame(spark, rows)).collect()
    assert assert_round_trip(chunks, rows, tokenizer) > 0.98
    total_tokens = (
        queries.packed_sequences(spark, medium_data).groupBy().sum("length").first()[0]
    )
    assert total_tokens == sum(chunk.length for chunk in chunks)


def test_edge_case_documents_round_trip(spark, tokenizer):
    rows = list(dict(corpora.make_edge_case_documents()).items())
    chunks = queries.pack_with_checksums(corpora.frame(spark, rows)).collect()
    assert_round_trip(chunks, rows, tokenizer)


def test_packs_each_duplicate_row_and_handles_empty_input(spark, encoder):
    documents = corpora.frame(spark, [(1, ""), (1, "")]).coalesce(1)
    chunks = packing.pack_documents(documents, encoder, end_id=9).select(
        "doc_id", "offset", "ids"
    )
    assert_rows_equal(chunks, [(1, 0, pack_token_ids(9)), (1, 1, pack_token_ids(9))])
    assert packing.pack_documents(documents.limit(0), encoder, end_id=9).collect() == []


def test_packing_is_independent_of_row_order_within_a_partition(spark, encoder):
    rows = [(i, corpora.generate_text(i, i)) for i in range(60)]
    dfs = (
        spark.createDataFrame(ordered_rows, ["doc_id", "text"])
        for ordered_rows in (rows, rows[::-1])
    )
    forward, backward = (
        packing.pack_documents(df.coalesce(1), encoder, 2, 256) for df in dfs
    )
    assert_rows_equal(forward, backward.collect())


@given(st.lists(st.integers(1, 700)), st.sampled_from([0, 0.9, 1]))
def test_sequence_of_size_class_k_contains_k_chunks_of_that_class(lengths, min_fill):
    documents = [
        packing.Piece(doc_id, n, 0, np.zeros(n)) for doc_id, n in enumerate(lengths)
    ]
    packed_lengths = [0] * len(lengths)
    for size_class, chunks in packing.pack_sequences(documents, 256, min_fill):
        assert sum(chunk.length for chunk in chunks) <= 256
        if size_class:
            assert [256 // chunk.length for chunk in chunks] == [
                size_class
            ] * size_class
            assert min_fill or all(chunk.start % 256 == 0 for chunk in chunks)
        for chunk in chunks:
            packed_lengths[chunk.doc_id] += chunk.length
    assert packed_lengths == lengths


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=3) | st.sampled_from([*" \n.,'sA1Σ\x1c", "<|endoftext|>"])
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    encoder, tokenizer, fragments
):
    text = "".join(fragments)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert [ids.tolist() for ids in encoder.encode([b"", text.encode()] * 2)] == [
        [],
        expected,
    ] * 2


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand a line."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder.load(spark, path).encode([text.encode()])[0].tolist() == expected
    with pytest.raises(ValueError):
        Encoder.load(spark, path, by_word=True)
