"""Cluster lines with an exact edit similarity self-join (no false negatives).

One edit changes at most three of a line's word trigrams (*grams*). All grams are ranked in a global
order, and each line selects a prefix with one more gram than the allowed edits can change. Two
similar lines then both select their first shared gram and are assigned to its *bucket* (the prefix
filter of Chaudhuri et al., 2006). Grams that are rare in a sample rank first, which keeps common
phrases out of the buckets without affecting the result.

A line's sketch is shuffled once to each of its buckets and compared there. Only candidate pairs
that pass the sketch filter are emitted as rows. The first pass verifies two candidates per line,
which resolves most buckets and connects most of a large near-duplicate cluster. In the remaining
buckets, only lines outside the largest connected component need to be compared with the rest.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from countscape.llm import corpus
from countscape.llm.edit_distance import edit_similarity
from countscape.llm.line_sketches import EPSILON, Tiles
from countscape.llm.sieve import BloomFilter
from countscape.llm.words import mix64
from countscape.operators.components import connected_components
from countscape.operators.joins import join_lookup, join_salted
from countscape.session import create_local_dataframe, materialize

GRAM_WORDS = 3
WORDS_PER_SHARD = 1_000_000
SHARDS_PER_PARTITION = 4
ID_BATCHES_PER_CHUNK = 50
LARGE_BUCKET_ROWS = 16
INITIAL_CANDIDATES = 2

# A task holds the sketches for up to two slices of a bucket, which take a few megabytes.
ROWS_PER_SLICE = 16 * 1024

BLOCK_SCHEMA = "tile bigint, shard bigint, entries binary"
_PAIR_SCHEMA = "id_a bigint, id_b bigint"
_PARTITION_SCHEMA = "part bigint, records binary"

# Grams far outnumber lines, so entries reference a line by a compact *tag*: five bytes of its id.
_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("tag_low", "<u4"), ("tag_high", "u1"), ("size", "i1")]
)
_TAG_MASK = 2**40 - 1
_MEMBER_DTYPE = np.dtype([("bucket", "<i8"), ("tag", "<i8"), ("is_split", "?")])

_SLOT_BITS = 22
_GRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A line's size is the logarithm of its word count, quantized to fit in one byte.
_SIZES_PER_DOUBLING = 12
_SIZES = (
    (np.log2(np.arange(2048).clip(1)) * _SIZES_PER_DOUBLING)
    .clip(max=127)
    .astype(np.int8)
)
_ANY_SIZE = -1


def estimate_frequency_levels(
    word_hashes: np.ndarray, n_words: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Estimate frequency levels from a sample of distinct lines.

    Returns two rows indexed by hash slot: one for words and one for grams.
    """
    grams = _gram_hashes(word_hashes, n_words, _gram_size(min_similarity))
    levels = np.zeros((2, 1 << _SLOT_BITS), np.uint8)
    slots, counts = np.unique(_hash_slots(word_hashes), return_counts=True)
    levels[0, slots] = np.minimum(3 * np.log2(1 + counts), 60)
    slots, counts = np.unique(_hash_slots(grams), return_counts=True)
    levels[1, slots] = np.where(counts > 2, 60 * GRAM_WORDS + 2 * np.log2(counts), 0)
    return levels


def select_prefix_grams(
    word_hashes: np.ndarray,
    n_words: np.ndarray,
    min_similarity: float,
    levels: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and hash of each prefix gram, given the word hashes of all lines.

    All lines being joined must use the same `levels` from `estimate_frequency_levels`, or none.
    """
    size = _gram_size(min_similarity)
    grams = _gram_hashes(word_hashes, n_words, size)
    n_grams = n_words + size - 1
    line_indices = np.repeat(np.arange(len(n_words)), n_grams)
    # Put the line index in the high 32 bits so that a single sort orders the grams of every line.
    ranks = line_indices.view(np.uint64) << 32
    ranks |= grams >> 40
    if levels is not None:
        word_levels = sum(
            _gram_columns(
                levels[0].take(_hash_slots(word_hashes)), n_words, size, padding=45
            )
        )
        ranks |= (
            np.maximum(word_levels, levels[1].take(_hash_slots(grams))).astype(
                np.uint32
            )
            << 24
        )
    max_changed = (size * (1 - min_similarity) * n_words + EPSILON).astype(np.int64)
    cutoffs = np.sort(ranks)[
        n_grams.cumsum() - n_grams + np.minimum(max_changed, n_grams - 1)
    ]
    selected = np.flatnonzero(ranks <= np.repeat(cutoffs, n_grams))
    return line_indices.take(selected), grams.take(selected)


def pack_gram_blocks(
    ids: np.ndarray, grams: np.ndarray, n_words: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack the grams of distinct lines into binary blocks by shard.

    Most grams are unique, so one row per gram would be wasteful.
    """
    buckets, order = _stable_sort_with_indices(
        (grams % (n_shards << 32)).view(np.int64)
    )
    ties = np.flatnonzero(buckets[1:] == buckets[:-1])
    duplicates = ties[ids[order[ties]] == ids[order[ties + 1]]]
    buckets, order = np.delete(buckets, duplicates), np.delete(order, duplicates)
    entries = np.empty(len(buckets), _ENTRY_DTYPE)
    tags = ids.take(order) & _TAG_MASK
    entries["key"], entries["tag_low"], entries["tag_high"] = buckets, tags, tags >> 32
    entries["size"] = _SIZES.take(n_words, mode="clip").take(order)

    def build_batch(mask: np.ndarray, tile: int | None = None) -> pa.RecordBatch:
        bounds = np.searchsorted(buckets[mask], np.arange(n_shards + 1) << 32)
        shards = np.flatnonzero(np.diff(bounds))
        offsets = (np.unique(bounds) * _ENTRY_DTYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(entries.compress(mask).view(np.uint8)),
        ]
        return pa.record_batch(
            {
                "tile": shards if tile is None else np.full_like(shards, tile),
                "shard": shards,
                "entries": pa.Array.from_buffers(pa.binary(), len(shards), buffers),
            }
        )

    # To avoid shard skew, keep a few representative lines per large bucket and route the overflow
    # to a tile with a negative id.
    is_overflow = np.zeros(len(buckets), bool)
    is_overflow[LARGE_BUCKET_ROWS:] = (
        buckets[LARGE_BUCKET_ROWS:] == buckets[:-LARGE_BUCKET_ROWS]
    )
    entries["size"][:-1][is_overflow[1:]] = entries["size"][is_overflow] = _ANY_SIZE
    yield build_batch(~is_overflow)
    if is_overflow.any():
        yield build_batch(is_overflow, int(ids.sum()) | -(2**63))


def tag() -> Column:
    """Return the low 40 bits of `id`, which identify a line in `find_candidate_buckets`."""
    return col("id").bitwiseAND(_TAG_MASK).alias("tag")


def find_duplicate_tags(lines: DataFrame, n_shards: int) -> DataFrame:
    """Return each `tag` shared by multiple lines. `clashes` flags collisions of different ids."""

    def pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while id_arrays := [
            batch["id"].to_numpy() for batch in islice(batches, ID_BATCHES_PER_CHUNK)
        ]:
            ids = np.sort(np.concatenate(id_arrays))
            # Two copies are enough to detect a duplicate. Drop the rest to avoid partition skew.
            ids = np.delete(ids, np.flatnonzero(ids[2:] == ids[:-2]))
            yield _hash_partition_records(
                ids, (ids & _TAG_MASK).view(np.uint64), n_shards
            )

    def find_duplicates(part: pa.Table) -> pa.Table:
        ids, n_lines = np.unique(_unpack_records(part, np.int64), return_counts=True)
        tags, n_ids = np.unique(ids & _TAG_MASK, return_counts=True)
        duplicates = np.union1d(ids[n_lines > 1] & _TAG_MASK, tags[n_ids > 1])
        return pa.table(
            {"tag": duplicates, "clashes": np.isin(duplicates, tags[n_ids > 1])}
        )

    partitions = (
        lines.select("id").mapInArrow(pack_ids, _PARTITION_SCHEMA).groupBy("part")
    )
    return partitions.applyInArrow(find_duplicates, "tag bigint, clashes boolean")


def find_candidate_buckets(
    blocks: DataFrame, n_shards: int, clashes: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each (bucket, tag) whose bucket may contain another line of similar length.

    `blocks` is the output of `pack_gram_blocks`. `is_split` marks buckets that no single task saw
    in full. Lines with the same tag are indistinguishable from duplicates here, so each colliding
    tag in `clashes` gets its own bucket.
    """

    def extract_members(tile: pa.Table) -> pa.Table:
        members = _distinct_members(_filter_members_by_size(tile, min_similarity))
        return pa.table(
            _hash_partition_records(members, _member_hashes(members), n_shards)
        )

    def deduplicate(part: pa.Table) -> pa.Table:
        members = _distinct_members(_unpack_records(part, _MEMBER_DTYPE))
        return pa.table({name: members[name].copy() for name in _MEMBER_DTYPE.names})

    partitions = (
        blocks.groupBy("tile")
        .applyInArrow(extract_members, _PARTITION_SCHEMA)
        .groupBy("part")
    )
    buckets = partitions.applyInArrow(
        deduplicate, "bucket bigint, tag bigint, is_split boolean"
    )
    return buckets.union(clashes.select("tag", "tag", lit(False)))


def cluster_similar_lines(
    lines: DataFrame,
    buckets: DataFrame,
    quote: Callable[[DataFrame], DataFrame],
    min_similarity: float,
) -> DataFrame:
    """Return (id, component) for each line that is similar to at least one other.

    `lines` (id, n_words, sketch) and `buckets` (from `find_candidate_buckets`) must be materialized.
    `quote` adds each line's words as a `payload` column, and is called only for candidates that pass
    the sketch filter. `component` is the smallest id reachable through pairs with an
    `edit_similarity` of at least `min_similarity`.
    """
    buckets = _merge_split_buckets(buckets)
    candidates, _ = materialize(
        _initial_candidate_pairs(lines, buckets, min_similarity)
    )
    edges = _verified(candidates.filter("bucket IS NULL"), lines, quote, min_similarity)
    components, _ = materialize(_find_components(edges))
    unresolved = join_lookup(
        buckets, candidates.select("bucket").dropna(), "bucket", "left_semi"
    )
    cross_pairs = _cross_component_pairs(
        lines, *materialize(unresolved), components, min_similarity
    )
    cross_edges = _verified(cross_pairs, lines, quote, min_similarity)
    return (
        components
        if cross_edges.isEmpty()
        else _find_components(cross_edges.union(components))
    )


def _gram_size(min_similarity: float) -> int:
    """Return the gram size. Low thresholds need shorter grams, as edits could change all long ones."""
    return max(
        size for size in range(1, GRAM_WORDS + 1) if size * (1 - min_similarity) <= 1
    )


def _gram_columns(
    values: np.ndarray, n_words: np.ndarray, size: int, padding: int = 0
) -> list[np.ndarray]:
    """Return one array per gram position, holding each gram's word value at that position."""
    positions = np.arange(len(values)) + np.repeat(
        (np.arange(len(n_words)) + 1) * (size - 1), n_words
    )
    n_grams = len(values) + len(n_words) * (size - 1)
    padded = np.full(n_grams + size - 1, padding, values.dtype)
    padded[positions] = values
    return [padded[shift : shift + n_grams] for shift in range(size)]


def _gram_hashes(word_hashes: np.ndarray, n_words: np.ndarray, size: int) -> np.ndarray:
    grams, *other_columns = _gram_columns(word_hashes, n_words, size)
    for column in other_columns:
        grams = grams * _GRAM_HASH_MULTIPLIER + column
    return grams


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative values and return them with their original indices.

    When a value and its index fit in one integer, sorting packed keys is much faster than argsort.
    """
    n_bits = len(values).bit_length()
    if values.max(initial=0) >> 63 - n_bits:
        order = np.argsort(values, kind="stable")
        return values[order], order
    keys = values << n_bits
    keys |= np.arange(len(values))
    keys.sort()
    return keys >> n_bits, keys & (1 << n_bits) - 1


def _hash_partition_records(
    records: np.ndarray, hashes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Hash-partition small records, emitting one packed row per partition instead of per record."""
    partition_ids, order = _stable_sort_with_indices(
        (hashes % (1 + n_shards // SHARDS_PER_PARTITION)).view(np.int64)
    )
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    blobs = [chunk.tobytes() for chunk in np.split(records.take(order), starts)[1:]]
    return pa.record_batch(
        {"part": partition_ids[starts], "records": pa.array(blobs, pa.binary())}
    )


def _unpack_records(part: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(part["records"].to_pylist()), dtype)


def _member_hashes(members: np.ndarray) -> np.ndarray:
    return mix64(members["bucket"].astype(np.uint64)) + members["tag"].astype(np.uint64)


def _distinct_members(members: np.ndarray) -> np.ndarray:
    members = members.take(
        np.argsort(_member_hashes(members) << 1 | members["is_split"])
    )
    is_equal = [members[name][1:] == members[name][:-1] for name in _MEMBER_DTYPE.names]
    return members.compress(~np.r_[False, np.all(is_equal, axis=0)][: len(members)])


def _filter_members_by_size(tile: pa.Table, min_similarity: float) -> np.ndarray:
    """Return a tile's bucket members that are close in size to a member with a different tag."""
    blobs = tile["entries"].to_pylist()
    entries = np.frombuffer(b"".join(blobs), _ENTRY_DTYPE)
    lengths = [len(blob) // _ENTRY_DTYPE.itemsize for blob in blobs]
    buckets, order = _stable_sort_with_indices(
        np.repeat(tile["shard"].to_numpy() << 32, lengths) | entries["key"]
    )
    is_shared = (entries["size"] == _ANY_SIZE).take(order)
    is_same_bucket = buckets[1:] == buckets[:-1]
    is_shared[1:] |= is_same_bucket
    is_shared[:-1] |= is_same_bucket
    shared = np.flatnonzero(is_shared)
    entries = entries.take(order[shared])
    tags = entries["tag_high"].astype(np.int64) << 32 | entries["tag_low"]
    sizes = entries["size"].astype(np.int64)
    size_order = np.argsort(sizes << 40 | tags)
    buckets, order = _stable_sort_with_indices(buckets[shared[size_order]])
    rows = np.stack([tags[size_order[order]], sizes[size_order[order]], buckets])
    tags, sizes, buckets = rows.compress(np.diff(rows, prepend=-1).any(axis=0), axis=1)

    max_size_gap = math.ceil(EPSILON - math.log2(min_similarity) * _SIZES_PER_DOUBLING)
    is_split = np.isin(buckets, buckets[sizes == _ANY_SIZE])
    is_group_start = (np.diff(buckets, prepend=-1) != 0) | (
        np.diff(sizes, prepend=0) > max_size_gap
    )
    starts = np.flatnonzero(is_group_start)
    counts = np.diff(starts, append=len(tags))
    # Near-duplicates share most grams. Keying buckets by a hash of their members deduplicates them.
    group_keys = np.add.reduceat(mix64(tags.astype(np.uint64)), starts).view(np.int64)
    # Large buckets with the same minimum tag mostly contain the same lines, so merge them too.
    group_keys = np.where(
        counts > LARGE_BUCKET_ROWS, np.minimum.reduceat(tags, starts), group_keys
    )
    buckets = np.where(is_split, buckets, np.repeat(group_keys, counts))
    keep_mask = is_split | np.repeat(counts > 1, counts)
    return np.rec.fromarrays(
        [buckets[keep_mask], tags[keep_mask], is_split[keep_mask]], _MEMBER_DTYPE
    )


def _merge_split_buckets(buckets: DataFrame) -> DataFrame:
    """Merge split buckets that have the same minimum tag and return (bucket, tag) rows.

    These mostly contain the same lines, which would otherwise be compared once per shared gram.
    """
    split = buckets.filter("is_split")
    unsplit = buckets.filter("NOT is_split").drop("is_split")
    min_tags, n_split = materialize(
        split.groupBy("bucket").agg(F.min("tag").alias("pool"))
    )
    if not n_split:
        return unsplit
    merged, _ = materialize(
        join_salted(split, min_tags, ["bucket"]).select("pool", "tag").distinct()
    )
    return unsplit.union(merged)


def _initial_candidate_pairs(
    lines: DataFrame, buckets: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each line with the next few candidates in its buckets, in order of length.

    Each row holds either a candidate pair (id_a, id_b) or a `bucket` that may have more candidates.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            matches = list(
                Tiles(batch, min_similarity).next_matches(INITIAL_CANDIDATES + 1)
            )
            if matches:
                left, right, ranks = map(np.concatenate, zip(*matches))
                is_initial = ranks < INITIAL_CANDIDATES
                pairs = _build_pair_batch(
                    batch, *(pa.array(side, mask=~is_initial) for side in (left, right))
                )
                unresolved = batch["bucket"].take(pa.array(left, mask=is_initial))
                yield pairs.append_column("bucket", unresolved)

    slice_counts = buckets.groupBy("bucket").agg(
        _n_slices(count("*")).alias("n_slices")
    )
    skewed_buckets, n_skewed = materialize(slice_counts.filter("n_slices > 1"))
    members = buckets.join(lines.select(tag(), "id", "n_words", "sketch"), "tag")
    slices = array(lit(0))
    if n_skewed:
        members = join_lookup(members, skewed_buckets, "bucket", "left").fillna(
            {"n_slices": 1}
        )
        # Replicate a few lines of each skewed bucket to all its slices to connect their components.
        sample_hash = pmod(xxhash64("bucket", "id"), col("n_slices") * ROWS_PER_SLICE)
        slices = when(sample_hash < 4 * LARGE_BUCKET_ROWS, _all_slices("n_slices"))
        slices = slices.otherwise(array(_assign_slice("n_slices")))
    tiles = _partition_by_tile(members, slices, "bucket")
    candidates = tiles.mapInArrow(generate_pairs, f"{_PAIR_SCHEMA}, bucket bigint")
    return candidates.unionByName(
        skewed_buckets.select("bucket"), allowMissingColumns=True
    ).distinct()


def _cross_component_pairs(
    lines: DataFrame,
    buckets: DataFrame,
    n_rows: int,
    groups: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return all candidate pairs that share a bucket but belong to different components."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            group_ids = (
                batch["stray_group"]
                .dictionary_encode()
                .indices.fill_null(-1)
                .to_numpy()
                + 1
            )
            for left, right in Tiles(batch, min_similarity).matches_between(group_ids):
                if len(left):
                    yield _build_pair_batch(batch, left, right)

    if not n_rows:
        return create_local_dataframe(lines.sparkSession, _PAIR_SCHEMA, [], [])
    tagged = lines.select(tag(), "id", "n_words", "sketch")
    filtered = BloomFilter.of(buckets, xxhash64("tag"), n_rows).keep(
        tagged, xxhash64("tag")
    )
    labelled = filtered.join(groups, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    members, _ = materialize(buckets.join(labelled, "tag").drop("tag"))
    multi_component_buckets, _ = materialize(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            _n_slices(F.sum("count")).alias("n_slices"),
            _n_slices(F.sum("count") - F.max("count")).alias("n_stray_slices"),
        )
        .filter("n_stray_slices > 0")
    )
    members = join_salted(members, multi_component_buckets, ["bucket"])
    members = members.withColumn("stray_group", nullif("component", "largest"))
    # Each tile pairs one slice of a bucket with one slice of its lines outside the largest component.
    width = col("n_slices")
    column_tiles = transform(
        _all_slices("n_stray_slices"), lambda i: i * width + _assign_slice(width)
    )
    row_start = _assign_slice("n_stray_slices") * width
    row_tiles = sequence(row_start, row_start + width - 1)
    tile_indices = when(isnull("stray_group"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    return _partition_by_tile(members, tile_indices, "stray_group").mapInArrow(
        generate_pairs, _PAIR_SCHEMA
    )


def _partition_by_tile(
    members: DataFrame, tile_indices: Column, extra_col: str
) -> DataFrame:
    """Replicate members to their bucket's `tile_indices`, then repartition and sort for `Tiles`."""
    return (
        members.withColumn("number", explode(tile_indices))
        .select(
            xxhash64("bucket", "number").alias("tile"),
            "id",
            "n_words",
            "sketch",
            extra_col,
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "n_words", "id")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        last_tile_start = pc.index(batch["tile"], batch["tile"][-1]).as_py()
        if last_tile_start or (pending and pending[-1]["tile"][-1] != batch["tile"][0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _build_pair_batch(
    lines: pa.RecordBatch, *row_indices: np.ndarray | pa.Array
) -> pa.RecordBatch:
    ids = [lines["id"].take(indices) for indices in row_indices]
    return pa.record_batch(
        {"id_a": pc.min_element_wise(*ids), "id_b": pc.max_element_wise(*ids)}
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(_explode_pair_ids(edges).distinct(), edges)


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("id_a", "id_b")).alias("id"))


def _verified(
    pairs: DataFrame,
    lines: DataFrame,
    quote: Callable[[DataFrame], DataFrame],
    min_similarity: float,
) -> DataFrame:
    """Verify each distinct pair once and return the similar ones as materialized (id_a, id_b) edges."""

    def is_similar(first: bytes, second: bytes) -> bool:
        words = first.split(), second.split()
        # Positional matches give a lower bound, so most pairs skip the edit distance computation.
        lower_bound = sum(map(operator.eq, *words)) / max(map(len, words))
        return (
            lower_bound >= min_similarity or edit_similarity(*words) >= min_similarity
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in corpus.chunks(batches, "payload_a"):
            mask = map(
                is_similar,
                chunk["payload_a"].to_pylist(),
                chunk["payload_b"].to_pylist(),
            )
            yield chunk.select(["id_a", "id_b"]).filter(np.fromiter(mask, bool))

    candidates, n_pairs = materialize(pairs.select("id_a", "id_b").distinct())
    if not n_pairs:
        return candidates
    line_ids = _explode_pair_ids(candidates)
    filtered = BloomFilter.of(line_ids, xxhash64("id"), 2 * n_pairs).keep(
        lines, xxhash64("id")
    )
    lines, _ = materialize(
        quote(filtered.join(line_ids.distinct(), "id")).select("id", "payload")
    )
    for side in "ab":
        payloads = lines.select("id", "payload").toDF(f"id_{side}", f"payload_{side}")
        candidates = join_salted(candidates, payloads, [f"id_{side}"])
    repartitioned = candidates.repartition("id_a", "id_b")
    return materialize(
        repartitioned.mapInArrow(verify_pairs, "id_a bigint, id_b bigint")
    )[0]


def _n_slices(n_rows: Column) -> Column:
    return ceil(n_rows / ROWS_PER_SLICE)


def _assign_slice(n_slices: Column | str) -> Column:
    return pmod(xxhash64("id"), n_slices)


def _all_slices(n_slices: str) -> Column:
    return sequence(lit(0), col(n_slices) - 1)
