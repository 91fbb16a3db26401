"""Removal of lines that repeat across a corpus, exactly or with small changes.

Lines travel as hashes. Exact repeats collapse in an aggregation, so a line in a third of all
documents is one row from then on. Text is fetched only for distinct lines whose sketches
`edit_join` finds close, and the documents are shuffled once, to have their lines taken out.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    posexplode,
    rank,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from countscape.functions.vectors import to_ragged_list_array
from countscape.llm import corpus, edit_join
from countscape.llm.line_sketches import compute_sketches
from countscape.llm.sieve import BloomFilter
from countscape.llm.words import hash_words, hash_sequences
from countscape.session import (
    eager_shuffle_cleanup,
    sized_shuffle_partitions,
    materialize,
)

MIN_SIMILARITY = 0.8
GRAMS_PER_BATCH = 500_000

# The sample that tells common grams from rare ones. It sets their order, never a result.
SAMPLE_DOCUMENTS = 1500
SAMPLE_BYTES = 4096

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum()).replace(
    b"\n", b""
)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b"0" * 10 + b" " * len(_SEPARATORS),
)
# Spaces and punctuation beyond ASCII: Latin-1 signs, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = re.compile(
    r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003\u3008-\u3011]"
)
_PUNCTUATION_LEAD_BYTES = b"\xc2\xe2\xe3"


def remove_repeated_lines(
    documents: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """One row per input row: doc_id, its remaining `text`, `n_lines` and its `removed_lines`.

    Lines end at line feeds and are numbered from 0. They are compared as words, ignoring case,
    punctuation and the value of digits. Two lines are linked if their `edit_similarity` is
    `min_similarity` or more. Of each connected group, the earliest line of the smallest doc_id
    stays.

    Lines without words always stay, and so a null or empty text is unchanged. Rows equal in doc_id
    and text count as one document and get the same result. A null doc_id comes after all others.
    """
    cleaned = _deduplicate_lines(documents.select("doc_id", "text"), min_similarity)
    return cleaned.select("row.doc_id", "row.text", "n_lines", "removed_lines")


def drop_repeated_lines(
    documents: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Whole rows with the text of `remove_repeated_lines`, less those that it leaves blank."""
    cleaned = _deduplicate_lines(documents, min_similarity)
    untouched = size("removed_lines") == 0
    return cleaned.filter(untouched | col("row.text").rlike(r"\S")).select("row.*")


def normalize(text: bytes) -> bytes:
    """Lower case, with zeros for digits and spaces for punctuation. Line feeds stay."""
    if text.isascii():
        return text.translate(_NORMALIZATION_TABLE)
    lowered = corpus.decoded(text).lower()
    if any(lead in text for lead in _PUNCTUATION_LEAD_BYTES):
        lowered = _UNICODE_PUNCTUATION.sub(" ", lowered)
    return lowered.encode().translate(_NORMALIZATION_TABLE)


def normalize_all(texts: list[bytes]) -> list[bytes]:
    """The texts as `normalize` gives them, each ending in a further line feed.

    Accented letters among ASCII ones are replaced where they stand, so such texts are not decoded.
    """
    block = bytearray(b"\n").join([*texts, b""]).translate(_NORMALIZATION_TABLE)
    codes = np.frombuffer(block, np.uint8)
    is_wide = codes > 127
    if 4 * np.count_nonzero(is_wide) > len(codes):
        return [normalize(text) + b"\n" for text in texts]
    wide = np.flatnonzero(is_wide)
    letters = _build_two_byte_lookup().take(
        codes[wide].astype(np.int64) << 8 | codes[wide + 1]
    )
    leads = np.flatnonzero(letters)
    codes[wide[leads]], codes[wide[leads] + 1] = letters[leads] >> 8, letters[leads]
    bounds = [0, *accumulate(len(text) + 1 for text in texts)]
    view = memoryview(block)
    plain = [view[start:end].tobytes() for start, end in pairwise(bounds)]
    others = np.delete(wide, np.r_[leads, leads + 1])
    for at in np.unique(np.searchsorted(bounds, others, "right") - 1):
        plain[at] = normalize(texts[at]) + b"\n"
    return plain


def compute_line_signatures(texts: list[bytes]) -> pa.ListArray:
    """Per text, the number, exact hash, checksum, length and sketch of each line with words."""
    plain = normalize_all(texts)
    block = b"".join(plain)
    starts, words = hash_words(block)
    line_ends = np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n"))
    lines, firsts, n_words = _find_nonempty_lines(starts, line_ends)

    first_lines = np.searchsorted(line_ends, np.cumsum([0, *map(len, plain)]))
    per_text = np.diff(np.searchsorted(lines, first_lines))
    columns = {
        "number": (lines - np.repeat(first_lines[:-1], per_text)).astype(np.int32),
        "id": hash_sequences(words, firsts).view(np.int64),
        "checksum": np.add.reduceat(words, firsts).view(np.int64),
        "n_words": n_words.astype(np.int32),
        "sketch": compute_sketches(words, n_words),
    }
    return to_ragged_list_array(pa.record_batch(columns).to_struct_array(), per_text)


def extract_line_grams(
    texts: list[bytes], min_similarity: float, levels: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """For each leading gram of each distinct line: the line's hash, the gram, the line's length."""
    ids, words, n_words = _distinct_lines(texts)
    owners, grams = edit_join.select_prefix_grams(
        words, n_words, min_similarity, levels
    )
    return ids.take(owners), grams, n_words.take(owners)


@cache
def _build_two_byte_lookup() -> np.ndarray:
    """For each character of two bytes, the two that it becomes in any context, or else 0."""
    letters = np.zeros(1 << 16, np.uint16)
    for letter in (chr(code).encode() for code in range(0x80, 0x800)):
        plain = normalize(letter)
        # A capital sigma is lowered differently at the end of a word.
        if len(plain) == 2 and normalize(b"a" + letter) == b"a" + plain:
            letters[int.from_bytes(letter)] = int.from_bytes(plain)
    return letters


def _distinct_lines(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The hashes of the distinct lines, those of all their words, and each one's number of words."""
    block = b"".join(normalize_all(texts))
    starts, words = hash_words(block)
    line_ends = np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n"))
    _, firsts, n_words = _find_nonempty_lines(starts, line_ends)
    ids = hash_sequences(words, firsts).view(np.int64)
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids, return_index=True)[1]] = True
    return ids[is_first], words[np.repeat(is_first, n_words)], n_words[is_first]


def _find_nonempty_lines(
    starts: np.ndarray, line_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The lines that have words, the first word of each, and its number of words."""
    n_words = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    lines = np.flatnonzero(n_words)
    return lines, (n_words.cumsum() - n_words)[lines], n_words[lines]


def _deduplicate_lines(documents: DataFrame, min_similarity: float) -> DataFrame:
    """Each `row` with its remaining text, beside `n_lines` and `removed_lines`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and be at most 1")
    lines, n_lines = materialize(_hash_lines(documents))
    with eager_shuffle_cleanup(lines.sparkSession), sized_shuffle_partitions(
        lines.sparkSession, n_lines
    ):
        removals = _find_lines_to_remove(documents, lines, min_similarity)
    return _apply_removals(documents, removals)


def _find_lines_to_remove(
    documents: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Stored rows of each `document` that loses lines, and their numbers as `removed`."""
    n_shards = (
        1 + (lines.agg(F.sum("n_words")).first()[0] or 0) // edit_join.WORDS_PER_SHARD
    )
    repeated, n_repeated = materialize(edit_join.find_duplicate_tags(lines, n_shards))
    grams = _build_gram_blocks(documents, lines, n_shards, min_similarity)
    clashes = repeated.filter("clashes")
    buckets = materialize(
        edit_join.find_candidate_buckets(grams, n_shards, clashes, min_similarity)
    )

    edited = _find_near_duplicate_lines(lines, *buckets, documents, min_similarity)
    removed = (
        _find_exact_duplicate_lines(lines, repeated, n_repeated)
        .union(edited)
        .select("place.*")
    )
    numbers = sort_array(collect_list("number")).alias("removed")
    return materialize(removed.groupBy("document").agg(numbers))[0]


def _hash_lines(documents: DataFrame) -> DataFrame:
    """The `place`, exact hash (`id`), `checksum`, `n_words` and `sketch` of every line with words.

    A few documents give their first such line their `opening`, which spares the sample a scan.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in corpus.chunks(batches, "text"):
            lines = compute_line_signatures(chunk["text"].to_pylist())
            owners = lines.value_parent_indices().to_numpy()
            firsts = pa.array(owners, mask=np.diff(owners, prepend=-1) == 0)
            found = pa.RecordBatch.from_struct_array(lines.flatten())
            found = found.append_column("document", chunk["document"].take(owners))
            yield found.append_column("opening", chunk["opening"].take(firsts))

    is_drawn = corpus.is_sample_candidate("doc_id", SAMPLE_DOCUMENTS, documents.count())
    opening = when(is_drawn, substring(corpus.to_utf8_bytes(), 1, SAMPLE_BYTES)).alias(
        "opening"
    )
    texts = documents.select(
        corpus.document_key().alias("document"),
        opening,
        corpus.to_utf8_bytes().alias("text"),
    )
    fields = "number int, id bigint, checksum bigint, n_words int, sketch binary"
    schema = StructType([*StructType.fromDDL(fields), *texts.drop("text").schema])
    lines = texts.mapInArrow(describe, schema)
    return lines.select(_place(), "id", "checksum", "n_words", "sketch", "opening")


def _build_gram_blocks(
    documents: DataFrame, lines: DataFrame, n_shards: int, min_similarity: float
) -> DataFrame:
    """The leading grams of all lines, packed for `edit_join.shared_buckets`."""
    openings = lines.select("place.document.doc_id", "opening").dropna(subset="opening")
    drawn = corpus.bounded_sample(openings, "doc_id", SAMPLE_DOCUMENTS)
    sample = drawn.toArrow()["opening"].to_pylist()
    levels = edit_join.estimate_frequency_levels(
        *_distinct_lines(sample)[1:], min_similarity
    )
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for chunk in corpus.chunks(batches, "text"):
            held.append(
                extract_line_grams(
                    chunk["text"].to_pylist(), min_similarity, shared.value
                )
            )
            if sum(len(ids) for ids, _, _ in held) >= GRAMS_PER_BATCH:
                yield from edit_join.pack_gram_blocks(
                    *map(np.concatenate, zip(*held)), n_shards
                )
                held = []
        if held:
            yield from edit_join.pack_gram_blocks(
                *map(np.concatenate, zip(*held)), n_shards
            )

    return documents.select(corpus.to_utf8_bytes().alias("text")).mapInArrow(
        blocks, edit_join.BLOCK_SCHEMA
    )


def _find_near_duplicate_lines(
    lines: DataFrame,
    buckets: DataFrame,
    n_rows: int,
    documents: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """The first `place` of every distinct line that similar lines connect to an earlier one."""
    earliest = F.min("place").alias("place")
    sieve = BloomFilter.of(buckets, xxhash64("tag"), n_rows)
    suspects, _ = materialize(
        sieve.keep(lines, xxhash64(edit_join.tag()))
        .groupBy("id")
        .agg(earliest, *(first(name).alias(name) for name in ("n_words", "sketch")))
    )
    quote = partial(_with_text, documents=documents)
    groups = edit_join.cluster_similar_lines(suspects, buckets, quote, min_similarity)
    groups, _ = materialize(groups.join(suspects, "id").select("place", "component"))
    return _find_duplicates_by_key(groups, ["component"])


def _with_text(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each line's words as `payload`. Sieves hold most other documents and lines back."""
    lines, n_lines = materialize(lines.select("id", "place"))
    keyed = documents.select(corpus.document_key().alias("document"), "text")
    texts = (
        BloomFilter.of(lines, xxhash64("place.document"), n_lines)
        .keep(keyed, xxhash64("document"))
        .select("document", posexplode(split("text", "\n")).alias("number", "line"))
        .select(_place(), corpus.to_utf8_bytes("line").alias("payload"))
    )
    likely = BloomFilter.of(lines, xxhash64("place"), n_lines).keep(
        texts, xxhash64("place")
    )
    plain = corpus.map_texts(
        lambda raw: list(map(normalize, raw)), "binary", col("payload")
    )
    return (
        lines.join(likely, "place")
        .dropDuplicates(["place"])
        .withColumn("payload", plain)
    )


def _find_exact_duplicate_lines(
    lines: DataFrame, tags: DataFrame, n_tags: int
) -> DataFrame:
    """The `place` of every line with the words of an earlier one, given the `tags` that repeat."""
    sieve = BloomFilter.of(tags, xxhash64("tag"), n_tags)
    hashes = lines.select("id", "checksum", "place")
    return _find_duplicates_by_key(
        sieve.keep(hashes, xxhash64(edit_join.tag())), ["id", "checksum"]
    )


def _find_duplicates_by_key(lines: DataFrame, keys: list[str]) -> DataFrame:
    """The `place` of every stored line that has the `keys` of an earlier one.

    Most lines of a large group find an earlier one in their own batch, and need not meet the rest.
    A document that comes twice has each place twice, and neither of those is the earlier.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fields = pa.table(batch).flatten().flatten()
            order = pc.sort_indices(
                fields, [(at, "ascending") for at in range(fields.num_columns)]
            )
            columns = fields.take(order).columns
            values = np.stack(
                [column.cast("int64").fill_null(0).to_numpy() for column in columns]
            )
            is_start = np.r_[True, np.diff(values[: len(keys)]).any(axis=0)]
            firsts = np.maximum.accumulate(is_start * np.arange(len(batch)))
            differs = pa.array((values != values[:, firsts]).any(axis=0))
            yield batch.take(order).append_column("is_later", differs)

    lines = lines.select(*keys, "place")
    is_later = col("is_later")
    marked = lines.mapInArrow(mark, lines.withColumn("is_later", lit(False)).schema)
    rivals = Window.partitionBy(*keys, when(is_later, xxhash64("place"))).orderBy(
        "place"
    )
    ranked = marked.withColumn("rank", rank().over(rivals))
    return ranked.filter(is_later | (col("rank") > 1)).select("place")


def _apply_removals(documents: DataFrame, removals: DataFrame) -> DataFrame:
    rows = corpus.with_document_key(documents).join(removals, "document", "left")
    lines, removed = col("lines"), col("removed")
    kept = array_except(sequence(lit(0), size(lines) - 1), removed)
    shortened = array_join(transform(kept, lambda number: lines[number]), "\n")
    text = when(removed.isNull(), col("row.text")).otherwise(shortened)
    # As a generator's output, the text is split once, and not again for each line that is read.
    return rows.withColumn("lines", explode(array(split("row.text", "\n")))).select(
        col("row").withField("text", text).alias("row"),
        when(col("row.text") != "", size(lines)).otherwise(0).alias("n_lines"),
        coalesce(removed, array()).alias("removed_lines"),
    )


def _place() -> Column:
    return struct("document", "number").alias("place")
