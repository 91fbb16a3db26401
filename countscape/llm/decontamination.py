"""Detect benchmark contamination in training text using winnowing (Schleimer et al., 2003).

Both sides select the minimum k-gram hash in every window of words. Identical windows select the
same k-gram, so joining on these *seeds* finds every shared window at under half the cost of joining
all windows. Each seed stores a few context words on either side. Extending a match through this
context verifies the window word by word, which avoids rereading text and rules out hash collisions.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from countscape.llm import corpus
from countscape.llm.sieve import BloomFilter, might_contain
from countscape.operators.joins import join_lookup
from countscape.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 7

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SEEDS_SCHEMA = """struct<n_words bigint, seeds array<struct<
    fingerprint bigint, window int, position int,
    before array<binary>, gram binary, after array<binary>>>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return doc_id, n_words, and the sorted `hit_words` and `item_ids` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is `window_words` consecutive words of a `benchmark` (item_id, text) row, or all words of
    a shorter row. `hit_words` holds the zero-based positions of document words in any matching
    window; `item_ids` lists the matched benchmark items. `gram_words` affects only performance.

    Null or empty text has no words, in either input. Duplicate documents produce duplicate rows,
    duplicate items count once, and an item with a null id adds to `hit_words` but not `item_ids`.
    """
    word_counts, matches = _find_matching_spans(
        documents, benchmark, window_words, gram_words
    )
    matched_positions = transform(
        collect_set("span"), lambda span: sequence(span["from"], span["to"])
    )
    matches_by_document = matches.groupBy("document").agg(
        sort_array(array_distinct(flatten(matched_positions))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return word_counts.join(matches_by_document, "document", "left").select(
        "document.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return the input rows, including duplicates, in which `find_contamination` finds no match."""
    # With a constant id, items that share a passage join to each document once, not once per item.
    constant_id_benchmark = benchmark.select(lit(0).alias("item_id"), "text")
    _, matches = _find_matching_spans(
        documents, constant_id_benchmark, window_words, gram_words
    )
    contaminated, _ = materialize(matches.select("document").distinct())
    return (
        corpus.with_document_key(documents)
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )


def winnow(
    word_hashes: np.ndarray, window_size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of the k-grams that are the leftmost minimum of some window."""
    n_grams = len(word_hashes) - k + 1
    n_windows = len(word_hashes) - window_size + 1
    gram_hashes = word_hashes[:n_grams]
    for offset in range(1, k):
        gram_hashes = (
            gram_hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_grams]
        )
    candidates = np.stack(
        [
            gram_hashes[offset : offset + n_windows]
            for offset in range(window_size - k + 1)
        ],
        1,
    )
    is_selected = np.zeros(n_grams, bool)
    is_selected[np.arange(n_windows) + candidates.argmin(axis=1)] = True
    return np.flatnonzero(is_selected), gram_hashes[is_selected]


def _find_matching_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return (document, n_words) per input row and (document, item_id, span) per matching span."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    item_seeds_col = _extract_seeds(
        lambda n_words: [min(n_words, window_words)], gram_words
    )
    item_seeds, n_item_seeds = materialize(
        benchmark.select("item_id", inline(item_seeds_col["seeds"])).drop("position")
    )

    # Short items use their own length as the window size; there are at most `window_words` sizes.
    window_sizes = sorted(item_seeds.agg(collect_set("window")).first()[0])
    bloom_filter = BloomFilter.of(
        item_seeds, col("fingerprint"), n_item_seeds
    ).to_numpy()
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(bloom_filter)
    doc_seeds_col = _extract_seeds(
        lambda _: window_sizes,
        gram_words,
        lambda keys: might_contain(bloom_broadcast.value, keys),
    )
    docs_with_seeds = documents.select(
        corpus.document_key().alias("document"), doc_seeds_col.alias("text")
    )
    docs_with_seeds, _ = materialize(docs_with_seeds.select("document", "text.*"))

    seed_lookup = item_seeds.distinct().withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    doc_seeds = docs_with_seeds.select("document", inline("seeds"))
    candidate_pairs = join_lookup(
        doc_seeds, seed_lookup, ["fingerprint", "window", "gram"]
    )
    gram_end = col("position") + least("window", lit(gram_words)) - 1
    span = struct(
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "from"
        ),
        (gram_end + _common_prefix_length("after", "item_after")).alias("to"),
    )
    extended_spans = candidate_pairs.select(
        "document", "item_id", "window", span.alias("span")
    )
    covers_window = col("span.to") - col("span.from") + 1 >= col("window")
    return docs_with_seeds.drop("seeds"), extended_spans.filter(covers_window)


def _extract_seeds(
    get_window_sizes: Callable[[int], Iterable[int]],
    gram_words: int,
    fingerprint_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Column:
    """Extract each text's word count and seeds. Words `before` a seed are listed nearest first."""

    def extract_from_text(text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        seeds = []
        for window_size in get_window_sizes(len(words)):
            if not 0 < window_size <= len(words):
                continue
            k = min(gram_words, window_size)
            starts, fingerprints = winnow(hashes, window_size, k)
            mask = (
                fingerprint_filter(fingerprints) if fingerprint_filter else slice(None)
            )
            for start, fingerprint in zip(
                starts[mask].tolist(), fingerprints[mask].view(np.int64).tolist()
            ):
                before = words[max(0, start + k - window_size) : start][::-1]
                gram = words[start : start + k]
                after = words[start + k : start + window_size]
                seeds.append(
                    (fingerprint, window_size, start, before, b" ".join(gram), after)
                )
        return len(words), seeds

    return corpus.map_texts(
        lambda texts: list(map(extract_from_text, texts)),
        _SEEDS_SCHEMA,
        corpus.to_utf8_bytes(),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")
