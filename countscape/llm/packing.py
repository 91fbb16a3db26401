"""Harmonic bin packing (Lee and Lee, 1985) of documents into training sequences.

A piece longer than 1/(k + 1) of a sequence and at most 1/k of it has size class k, and k such
pieces form a sequence. Size classes and tasks are independent, so no shuffle is needed and each
task holds only one open sequence per class.

With plain harmonic packing, a class 1 sequence could be half padding. A document that underfills
its slot is therefore split: its head fills a slot of the next class, and its tail is packed like a
new document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countscape.llm import corpus
from countscape.llm.tokens import ID_TYPE, CHUNK_BYTES, Encoder

SEQUENCE_TOKENS = 4096
MIN_FILL = 0.95
SEQUENCES_PER_BATCH = 256

PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, size_class int, ids binary"""


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    @property
    def length(self) -> int:
        return len(self.ids)

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` tokens and the remainder, which may be empty."""
        head, tail = self.ids[:length], self.ids[length:]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    min_fill: float = MIN_FILL,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of at most `capacity`.

    Returns one row per piece: doc_id, its `start` in the document, its `length`, `doc_tokens`,
    `sequence_id` (unique, not consecutive), its gapless `offset` in the sequence, the sequence's
    `size_class` and the `ids` as little-endian 32-bit values. A document is split if it would fill
    less than `min_fill` of its slot, so 0 splits only at `capacity`. Pieces still buffered when a
    task ends are concatenated and chunked into sequences with a null size class.

    Null or empty text yields only `end_id`. All rows are packed, even duplicates or null doc_ids.
    """
    if capacity < 1 or not 0 <= min_fill <= 1:
        raise ValueError("capacity must be positive, and min_fill lie between 0 and 1")
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        end_token = np.array([end_id], ID_TYPE)
        for chunk in corpus.chunks(batches, "text", CHUNK_BYTES):
            doc_ids, texts = chunk.to_pydict().values()
            for doc_id, token_ids in zip(doc_ids, encoder.encode(texts)):
                yield Piece(
                    doc_id,
                    len(token_ids) + 1,
                    0,
                    np.concatenate([token_ids, end_token]),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        sequences = zip(
            sequence_ids, pack_sequences(tokenize(batches), capacity, min_fill)
        )
        while batch := list(islice(sequences, SEQUENCES_PER_BATCH)):
            rows = [
                row
                for sequence_id, sequence in batch
                for row in _rows(sequence_id, *sequence)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    texts = documents.select(
        col("doc_id").cast("bigint"), corpus.to_utf8_bytes().alias("text")
    )
    # Sort within partitions so that a retried task builds the same sequences.
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def pack_sequences(
    documents: Iterable[Piece], capacity: int, min_fill: float
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Pack one task's documents, yielding each sequence as (size class, pieces)."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for remainder in documents:
        while remainder.length:
            piece, remainder = remainder.split(
                _fitting_length(remainder.length, capacity, min_fill)
            )
            size_class = capacity // piece.length
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
    remaining_pieces = (
        piece for size_class in sorted(open_bins) for piece in open_bins[size_class]
    )
    for pieces in _concatenate_and_chunk(remaining_pieces, capacity):
        yield None, pieces


def _fitting_length(length: int, capacity: int, min_fill: float) -> int:
    size_class = capacity // length
    fits = size_class > 0 and size_class * length >= min_fill * capacity
    return length if fits else capacity // (size_class + 1)


def _concatenate_and_chunk(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[list[Piece]]:
    sequence, free_capacity = [], capacity
    for remainder in pieces:
        while remainder.length:
            piece, remainder = remainder.split(free_capacity)
            sequence.append(piece)
            free_capacity -= piece.length
            if not free_capacity:
                yield sequence
                sequence, free_capacity = [], capacity
    if sequence:
        yield sequence


def _rows(
    sequence_id: int, size_class: int | None, pieces: list[Piece]
) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        source_fields = piece.doc_id, piece.start, piece.length, piece.doc_tokens
        yield *source_fields, sequence_id, offset, size_class, piece.ids.tobytes()
        offset += piece.length
