"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from countscape.llm import corpus
from countscape.llm.pigeonhole import cluster_fingerprints
from countscape.operators.joins import join_salted
from countscape.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, the 64-bit `fingerprint` and the `component_id` for each input row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    each component is labeled with its smallest doc_id. Null, empty and blank texts have fingerprint
    0 and are clustered as usual. Duplicate rows are preserved. `component_id` is null only if every
    doc_id in the component is null.
    """
    fingerprints, clusters = _cluster_documents(documents, shingle_words, max_distance)
    clusters, _ = materialize(clusters)
    representatives, _ = materialize(
        _select_representatives(clusters).select("component", "document.doc_id")
    )
    labeled = join_salted(clusters.drop("document"), representatives, ["component"])
    components, _ = materialize(
        labeled.select("fingerprint", col("doc_id").alias("component_id"))
    )
    members = fingerprints.select("document.doc_id", "fingerprint")
    return join_salted(members, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest doc_id in each `near_duplicate_groups` cluster.

    Exactly one row is kept even if it has exact duplicates or shares its doc_id within the cluster.
    """
    fingerprints, clusters = _cluster_documents(documents, shingle_words, max_distance)
    representatives = _select_representatives(clusters).select(
        "document", lit(True).alias("leads")
    )
    counts = (
        fingerprints.groupBy("document")
        .count()
        .join(representatives, "document", "left")
    )
    # Most rows represent their cluster and occur once. Listing only the rest keeps the join small.
    duplicates, _ = materialize(counts.filter("leads IS NULL OR count > 1"))
    keyed = corpus.with_document_key(documents)
    repeated_representatives = duplicates.filter("leads")
    deduped = keyed.join(duplicates, "document", "left_anti")
    if not repeated_representatives.isEmpty():
        deduped = deduped.union(
            keyed.join(
                repeated_representatives, "document", "left_semi"
            ).dropDuplicates(["document"])
        )
    return deduped.select("row.*")


def shingle_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a binary text column's word shingles, including repeated shingles.

    Text shorter than `shingle_words` words forms a single shingle. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def iter_shingles(text: bytes) -> Iterable[bytes]:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        return map(b" ".join, zip(*shifted))

    def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
        hashes = array("Q")
        counts = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            n_before = len(hashes)
            hashes.extend(
                map(xxhash.xxh64_intdigest, iter_shingles(text), repeat(HASH_SEED))
            )
            counts[row] = len(hashes) - n_before
        fingerprints = np.zeros(len(texts), np.int64)
        starts = (counts.cumsum() - counts)[counts > 0]
        fingerprints[counts > 0] = majority_bits(
            np.frombuffer(hashes, np.uint64), starts
        )
        return fingerprints

    return corpus.map_texts(compute_fingerprints, "bigint", text)


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each non-empty segment of hashes, as a signed int64."""
    # Each byte of a sum counts one bit's votes, so sum in chunks of at most 255 to avoid overflow.
    chunk_starts = np.union1d(starts, np.arange(0, len(hashes), 255))
    sums = np.empty((8, len(chunk_starts)), "<u8")
    votes = np.empty_like(hashes)
    for shift in range(8):
        np.bitwise_and(
            np.right_shift(hashes, shift, out=votes), 0x0101_0101_0101_0101, out=votes
        )
        sums[shift] = np.add.reduceat(votes, chunk_starts)
    bit_counts = (
        sums.view(np.uint8).reshape(8, -1, 8).transpose(2, 0, 1).reshape(64, -1)
    )
    totals = np.add.reduceat(
        bit_counts, np.searchsorted(chunk_starts, starts), axis=1, dtype=np.int32
    )
    is_set = totals > np.diff(starts, append=len(hashes)) // 2
    return np.packbits(is_set.T.ravel(), bitorder="little").view("<i8")


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's first document and component."""
    fingerprint = shingle_fingerprint(corpus.to_utf8_bytes(), shingle_words).alias(
        "fingerprint"
    )
    fingerprints, _ = materialize(
        documents.select(corpus.document_key().alias("document"), fingerprint)
    )
    distinct, n_distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    nodes = distinct.withColumn("id", col("fingerprint"))
    return fingerprints, cluster_fingerprints(nodes, n_distinct, max_distance).drop(
        "id"
    )


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("component").agg(F.min("document").alias("document"))
