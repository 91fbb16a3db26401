"""Similarity joins on 64-bit fingerprints by Hamming distance.

Each fingerprint is split into d + e blocks. Two fingerprints within Hamming distance d match in at
least e blocks, so they share the *bucket* for some combination of e blocks (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Larger tables use a larger e, which keeps the
buckets small without changing the result.

A bucket emits only enough edges to connect its rows, never all pairs. A skewed bucket is split
into slices that are processed independently. After that pass nearly all of its rows are in one
component, so only the residual rows need to be compared against every slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from countscape.operators.components import connected_components, label_local_components
from countscape.operators.joins import join_lookup
from countscape.session import materialize

ROWS_PER_SLICE = 1024
FINGERPRINTS_PER_BUCKET = 65_536
PAIRS_PER_BATCH = 65_536

Verifier = Callable[[bytes, bytes], bool]


def cluster_fingerprints(
    df: DataFrame,
    n_rows: int,
    max_distance: int,
    verify: Verifier | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Cluster rows by fingerprint similarity and add a `component` column.

    `df` must be materialized, with `n_rows` rows, a unique bigint `id` and a `fingerprint`. Two
    rows share an edge if their fingerprints are within Hamming distance `max_distance` and
    `verify`, if provided, accepts their binary `payload`s. Each connected component is labeled
    with its smallest id. The `payload` column is dropped from the result.
    """
    payload_cols = ["payload"] if verify else []
    masks = bucket_masks(n_rows, max_distance, rows_per_slice)
    bucketed, n_skewed = _place(
        df.select("id", "fingerprint", *payload_cols), masks, rows_per_slice
    )
    slice_id = pmod(xxhash64("id"), col("n_slices"))

    def build_edges(
        members: DataFrame, label_col: str, *tile_cols: Column | str
    ) -> DataFrame:
        tile_key = xxhash64("bucket", *tile_cols).alias("tile")
        tiles = members.select(
            tile_key, col(label_col).alias("label"), "fingerprint", *payload_cols
        )
        # Materialize the edges, or connected components would need two Python workers per task.
        return materialize(_build_tile_edges(tiles, max_distance, verify))[0]

    components = connected_components(
        df.drop("payload"), build_edges(bucketed, "id", slice_id)
    )
    if not n_skewed:
        return components

    components, _ = materialize(components)
    skewed_rows, _ = materialize(
        bucketed.filter("n_slices > 1").join(components.select("id", "component"), "id")
    )
    replicated = _replicate_across_slices(
        skewed_rows.withColumn("slice", slice_id), rows_per_slice
    )
    existing_edges = components.filter("id != component").select("id", "component")
    new_edges = build_edges(replicated, "component", "slice", "stray_slice")
    return connected_components(
        components.drop("component"), new_edges.union(existing_edges)
    )


def find_candidate_fingerprints(
    df: DataFrame,
    n_rows: int,
    max_distance: int,
    bucket_capacity: int = FINGERPRINTS_PER_BUCKET,
) -> DataFrame:
    """Return the distinct `fingerprint`s that may be within `max_distance` bits of another row's.

    Prefilters a materialized `df` to the few rows whose payloads `cluster_fingerprints` needs.
    There are no false negatives. Fingerprints in skewed buckets are all returned unchecked.
    """
    masks = bucket_masks(n_rows, max_distance, bucket_capacity)
    bucketed, n_skewed = _place(df.select("fingerprint"), masks, bucket_capacity)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_tile(batches):
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            is_candidate = [
                has_neighbor(fingerprints[start:end], max_distance)
                for start, end in bounds
            ]
            yield batch.select(["fingerprint"]).filter(np.concatenate(is_candidate))

    tiles = bucketed.filter("n_slices = 1").select(
        col("bucket").alias("tile"), "fingerprint"
    )
    candidates = _partition_by_tile(tiles).mapInArrow(
        filter_candidates, "fingerprint bigint"
    )
    if n_skewed:
        candidates = candidates.union(
            bucketed.filter("n_slices > 1").select("fingerprint")
        )
    return candidates.distinct()


def bucket_masks(n_rows: int, max_distance: int, capacity: int) -> list[int]:
    """Return the fewest bit masks that keep the expected bucket size within `capacity` / 4.

    Any two fingerprints within `max_distance` bits are equal under at least one mask.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must lie between 0 and 16 bits")
    n_key_blocks = 1
    while 4 * n_rows > capacity * 2 ** (
        64 * n_key_blocks / (max_distance + n_key_blocks)
    ):
        n_key_blocks += 1
    blocks = _split_mask(2**64 - 1, max_distance + n_key_blocks)
    return [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]


def has_neighbor(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Flag the unsigned fingerprints in a bucket that are within `max_distance` bits of another.

    Large buckets are subdivided using blocks of the bits that vary within the bucket.
    """
    if len(fingerprints) ** 2 <= PAIRS_PER_BATCH:
        return (
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ).sum(axis=1) > 1
    matched = np.zeros(len(fingerprints), bool)
    varying_bits = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
    for block in _split_mask(varying_bits, max_distance + 1):
        order = np.argsort(fingerprints & block)
        sorted_fingerprints = fingerprints[order]
        keys = sorted_fingerprints & block
        ends = np.searchsorted(keys, keys, "right")
        sizes = ends - np.searchsorted(keys, keys)
        step = max(1, 4 * PAIRS_PER_BATCH // sizes.max())
        for start in range(0, len(fingerprints), step):
            unmatched = start + np.flatnonzero(~matched[order[start : start + step]])
            counts = sizes[unmatched]
            left = np.repeat(unmatched, counts)
            right = np.arange(len(left)) + np.repeat(
                ends[unmatched] - counts.cumsum(), counts
            )
            distances = np.bitwise_count(
                sorted_fingerprints[left] ^ sorted_fingerprints[right]
            )
            close_pairs = np.flatnonzero((distances <= max_distance) & (left != right))
            matched[order[left[close_pairs]]] = matched[order[right[close_pairs]]] = (
                True
            )
    return matched


def _split_mask(mask: int, n_blocks: int) -> list[int]:
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [sum(bits[offset::n_blocks]) for offset in range(n_blocks)]


def _place(df: DataFrame, masks: list[int], capacity: int) -> tuple[DataFrame, int]:
    """Assign each row to one `bucket` per mask and add that bucket's `n_slices`.

    Also returns the number of skewed buckets, which need more than one slice.
    """
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    bucketed = (
        df.withColumn("mask", explode(lit(signed_masks).cast("array<bigint>")))
        .withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        .drop("mask")
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / capacity).alias("n_slices")
    )
    skewed_buckets, n_skewed = materialize(slice_counts.filter("n_slices > 1"))
    if not n_skewed:
        return bucketed.withColumn("n_slices", lit(1)), 0
    return (
        join_lookup(bucketed, skewed_buckets, "bucket", "left").fillna({"n_slices": 1}),
        n_skewed,
    )


def _replicate_across_slices(skewed_rows: DataFrame, capacity: int) -> DataFrame:
    """Replicate rows to pair every `stray_slice` of a bucket with every `slice` of that bucket.

    `stray_slice` partitions the residual rows, those outside the bucket's largest component.
    """
    n_residual = F.sum("count") - F.max("count")
    multi_component_buckets = (
        skewed_rows.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(n_residual / capacity).alias("n_stray_slices"),
        )
        .filter("n_stray_slices > 0")
    )
    members = join_lookup(skewed_rows, multi_component_buckets, "bucket")

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    residual_rows = (
        members.filter("component != largest")
        .withColumn("stray_slice", pmod(xxhash64("id"), col("n_stray_slices")))
        .withColumn("slice", explode_range("n_slices"))
    )
    return members.withColumn(
        "stray_slice", explode_range("n_stray_slices")
    ).unionByName(residual_rows)


def _build_tile_edges(
    tiles: DataFrame, max_distance: int, verify: Verifier | None
) -> DataFrame:
    """Build edges (id_a, id_b) from each label to the smallest connected label in its tile."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_tile(batches):
            labels = batch["label"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            payloads = batch["payload"].to_pylist() if verify else []
            roots = labels.copy()
            for tile in starmap(slice, bounds):
                differing_bits = (fingerprints[tile, None] ^ fingerprints[tile]).view(
                    np.uint64
                )
                is_close = np.bitwise_count(differing_bits) <= max_distance
                roots[tile] = _merge_labels(
                    labels[tile], is_close, payloads[tile], verify
                )
            yield pa.record_batch({"id_a": labels, "id_b": roots}).filter(
                labels != roots
            )

    return _partition_by_tile(tiles).mapInArrow(emit_edges, "id_a bigint, id_b bigint")


def _merge_labels(
    labels: np.ndarray,
    is_close: np.ndarray,
    payloads: list[bytes],
    verify: Verifier | None,
) -> np.ndarray:
    """Return the smallest label in each row's connected component.

    Each iteration checks one candidate per row and skips pairs that are already connected.
    """
    left, right = np.nonzero(is_close & (labels[:, None] > labels))
    if not len(left):
        return labels
    unique_labels, components = np.unique(labels, return_inverse=True)
    while len(left):
        selected = np.diff(left, prepend=-1) != 0
        pairs = np.stack([left[selected], right[selected]], axis=1)
        if verify:
            pairs = pairs[[verify(payloads[i], payloads[j]) for i, j in pairs.tolist()]]
        components = label_local_components(len(unique_labels), *components[pairs].T)[
            components
        ]
        pending = ~selected & (components[left] != components[right])
        left, right = left[pending], right[pending]
    return unique_labels[components]


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int]]]]:
    """Align sorted batches to tile boundaries and yield each with its tiles' row ranges.

    Most tiles have only a few rows, so the overhead of a grouped-map call per tile would dominate.
    """
    remainder = None
    for batch in batches:
        if remainder is not None:
            batch = pa.concat_batches([remainder, batch])
        tiles = batch["tile"].to_numpy()
        starts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist()]
        remainder = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), list(pairwise(starts))
    if remainder:
        yield remainder, [(0, len(remainder))]
