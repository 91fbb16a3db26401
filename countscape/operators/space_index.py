"""A spatial index that partitions points so that a search compares only nearby candidates.

Points are ordered by cell and split into equal-sized blocks; a dense cell simply spans several
blocks. `search` takes one shuffle, which routes each query only to the blocks of the cells that it
probes. When a query may probe many blocks, `explore` writes the blocks once instead, and each group
of nearby queries reads the ones that it needs. A saved index reuses its stored blocks.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    explode_outer,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from countscape.functions.vectors import (
    to_ragged_list_array,
    iter_chunks,
    to_matrix,
    with_plain_features,
)
from countscape.operators.cells import MAX_CELLS_WITH_MARGINS, Cells
from countscape.operators.points import Points, affine_map
from countscape.session import create_local_dataframe, new_scratch_path
from countscape.sources.files import TaskFileSystems
from countscape.sources.storage import Storage

MAX_CELLS = 32_768
CELLS_PER_BLOCK = 4
MIN_BLOCKS = 8
MAX_BLOCK_ROWS = 8192
MAX_BLOCK_CELLS = 32 * 1024 * 1024

# A task handles about this many blocks' worth of queries; hot blocks are replicated across tasks.
QUERY_BLOCKS_PER_TASK = 8
N_TRIAL_QUERIES = 256

# Spark decodes up to a whole row group at once, and a row is a whole sample.
_BLOCK_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 10,
}

# Maps query vectors to a mask of the cells that each one probes, and each one's search radius.
RouteFn = Callable[[Cells, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Maps a block's (id, features) in slot order and its queries' (id, features, reach) to result rows.
CompareFn = Callable[
    [Cells, pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


@dataclass(frozen=True)
class StoredBlocks:
    """Task-side reader for blocks in shared storage. `numbers` lists the non-empty blocks."""

    cells: Cells
    block_rows: int
    folder: str
    numbers: list[int]

    def read(self, block_id: int) -> pa.Table:
        """Read a block's (id, features, slot) in slot order, with its vectors unpacked."""
        fs, path = TaskFileSystems().resolve(f"{self.folder}/block={block_id}")
        block = pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)
        return with_plain_features(block)

    def lower_bounds(self, vectors: pa.Array) -> np.ndarray:
        """Return a lower bound on the distance from each vector to each block in `numbers`."""
        cells = self.cells
        slots = np.array(self.numbers) * self.block_rows
        starts = np.searchsorted(cells.starts + cells.sizes, slots, "right")
        ends = np.searchsorted(cells.starts, slots + self.block_rows)
        block_bounds = []
        for chunk in iter_chunks([vectors], cells.row_size):
            bounds = cells.lower_bounds(to_matrix(chunk))
            block_bounds.append(
                [bounds[:, start:end].min(axis=1) for start, end in zip(starts, ends)]
            )
        return np.hstack(block_bounds).T


# Returns the result rows for a group of nearby queries, given as (id, features, slot).
BlockSearchFn = Callable[[StoredBlocks, pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class SpaceIndex:
    """Points and their `Cells`, which are broadcast as a dictionary of plain arrays.

    Once the index is saved, `folder` holds its blocks and cells.
    """

    points: Points
    shared_cells: Broadcast
    block_rows: int
    folder: str | None = None

    @classmethod
    def build(
        cls,
        points: Points,
        seed: int = 0,
        fine: bool = False,
        block_rows: int | None = None,
    ) -> SpaceIndex:
        """Build an index with about sqrt(2 n) cells, and at least several cells per block.

        Exact search benefits more from margins than from extra cells, so the cell count is capped
        at the most that supports margins, unless the blocks need more. A `fine` index raises that
        cap, which keeps approximate and small-radius searches far below quadratic cost.
        """
        max_rows = max(1, MAX_BLOCK_CELLS // max(1, points.width))
        block_rows = block_rows or min(balanced_block_rows(points.count), max_rows)
        target_cells = min(
            math.sqrt(2 * points.count), MAX_CELLS if fine else MAX_CELLS_WITH_MARGINS
        )
        n_cells = min(
            MAX_CELLS,
            math.ceil(max(target_cells, CELLS_PER_BLOCK * points.count / block_rows)),
        )
        geometry = vars(Cells.fit(points, n_cells, seed)) if points.count else {}
        return cls(points, points.spark.sparkContext.broadcast(geometry), block_rows)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SpaceIndex:
        """Load the index saved in `folder`."""
        folder = Storage(spark).qualify(folder)
        fs, path = TaskFileSystems().resolve(f"{folder}/_cells.npz")
        with fs.open_input_stream(path) as stream:
            geometry = dict(np.load(io.BytesIO(stream.read())))
        count, width, block_rows = geometry.pop("shape").tolist()
        features_type = (
            "binary" if geometry.pop("is_packed", False) else "array<double>"
        )
        blocks = spark.read.schema(f"id string, features {features_type}").parquet(
            folder
        )
        points = Points(blocks.select("id", "features"), count, width)
        return cls(points, spark.sparkContext.broadcast(geometry), block_rows, folder)

    def save(self, folder: str) -> SpaceIndex:
        """Write the blocks and cells to a new folder and return an index backed by it."""
        storage = Storage(self.points.spark)
        folder = storage.qualify(folder)
        arrays = {
            name: array
            for name, array in self.shared_cells.value.items()
            if array is not None
        }
        if self.points.count:
            self._write_blocks(folder)
            arrays["sample"] = arrays["sample"][:N_TRIAL_QUERIES]
        storage.make_folder(folder)
        archive = io.BytesIO()
        shape = [self.points.count, self.points.width, self.block_rows]
        np.savez(archive, shape=shape, is_packed=self.points.is_packed, **arrays)
        fs, path = TaskFileSystems().resolve(f"{folder}/_cells.npz")
        with fs.open_output_stream(path) as stream:
            stream.write(archive.getvalue())
        return replace(self, folder=folder)

    @property
    def cells(self) -> Cells:
        return Cells(**self.shared_cells.value)

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.points.count / self.block_rows)

    def may_hold_many_copies(self, n_harmless: int) -> bool:
        """Check for an oversized cell. Duplicates share a cell, so a large group would cause one."""
        if self.points.count == 0:
            return False
        return self.cells.sizes.max() > max(8 * self.cells.sizes.mean(), n_harmless)

    def slot(self) -> Column:
        """Return each point's sort position, from 0 to the point count, preserving locality."""
        broadcast_cells = self.shared_cells

        @arrow_udf("bigint")
        def assign_slots(features: pa.Array, id_hashes: pa.Array) -> pa.Array:
            cells = Cells(**broadcast_cells.value)
            chunks = iter_chunks([features], cells.row_size)
            cell_ids = np.concatenate(
                [cells.homes(to_matrix(chunk)) for chunk in chunks]
            )
            return pa.array(
                cells.starts[cell_ids]
                + id_hashes.to_numpy() % cells.sizes[cell_ids].clip(1)
            )

        return assign_slots("features", xxhash64("id"))

    def main_coordinates(self, n_axes: int, extent: float) -> Column:
        """Project each point onto the sample's principal axes, scaled to about `extent`."""
        if self.points.count == 0:
            return array_repeat(lit(0.0), n_axes)
        cells = self.cells
        axes = np.pad(cells.axes, [(0, 0), (0, n_axes)])[:, :n_axes]
        axes = (
            axes
            * extent
            / max(np.abs((cells.sample - cells.center) @ axes).max(), 1e-6)
        )
        return affine_map(self.points.spark, axes, -cells.center @ axes)

    def search(
        self, queries: Points, route_fn: RouteFn, compare_fn: CompareFn, schema: str
    ) -> DataFrame:
        """Apply `compare_fn` to each query and every block that overlaps one of its probed cells."""
        if self.points.count == 0:
            return self.points.spark.createDataFrame([], schema)
        if queries.is_packed != self.points.is_packed:
            unpacked_index = replace(self, points=self.points.unpacked())
            return unpacked_index.search(
                queries.unpacked(), route_fn, compare_fn, schema
            )
        cells = self.cells
        trial_queries = self.cells.sample[:N_TRIAL_QUERIES]
        probed_blocks = _visited_blocks(
            cells, route_fn(cells, trial_queries)[0], self.block_rows
        ).flatten()
        probe_rates = np.bincount(
            probed_blocks.to_numpy(), minlength=self.n_blocks
        ) / len(trial_queries)
        routed_queries = queries.frame.withColumn("trip", self._trip(route_fn)).select(
            "id", "features", "trip.reach", explode_outer("trip.blocks").alias("block")
        )
        return self._meet(
            routed_queries, probe_rates * queries.count, compare_fn, schema
        )

    def explore(
        self, queries: Points, search_fn: BlockSearchFn, schema: str
    ) -> DataFrame:
        """Call `search_fn` with the stored blocks and about one block of nearby queries at a time.

        Each vector is shuffled once, regardless of how many blocks its query reads.
        """
        spark = self.points.spark
        broadcast_cells = self.shared_cells
        block_rows = self.block_rows
        if self.points.count == 0 or queries.count == 0:
            return spark.createDataFrame([], schema)
        folder = self.folder or Storage(spark).qualify(
            new_scratch_path(spark, "blocks")
        )
        if not self.folder:
            self._write_blocks(folder)
        name_parts = (
            name.partition("block=") for name in Storage(spark).names_in(folder)
        )
        block_ids = sorted(int(block_id) for _, _, block_id in name_parts if block_id)
        is_self_join = queries is self.points

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = StoredBlocks(
                Cells(**broadcast_cells.value), block_rows, folder, block_ids
            )
            for batch in batches:
                if is_self_join:
                    for block_id in np.take(block_ids, batch["id"].to_numpy()):
                        yield search_fn(
                            blocks,
                            pa.concat_batches(blocks.read(block_id).to_batches()),
                        )
                else:
                    yield search_fn(blocks, with_plain_features(batch))
            pa.default_memory_pool().release_unused()

        if is_self_join:
            groups = spark.range(len(block_ids), numPartitions=len(block_ids))
        else:
            n_groups = math.ceil(
                queries.count / min(block_rows, balanced_block_rows(queries.count))
            )
            with_slots = queries.frame.select(
                "id", "features", self.slot().alias("slot")
            )
            groups = with_slots.repartitionByRange(
                n_groups, "slot", "id"
            ).sortWithinPartitions("slot")
        return groups.mapInArrow(search_partition, schema)

    def _write_blocks(self, folder: str) -> None:
        """Write the points as a table partitioned by block."""
        block = least(floor(col("slot") / self.block_rows), lit(self.n_blocks - 1))
        sorted_points = (
            self.points.frame.select("id", "features", self.slot().alias("slot"))
            .withColumn("block", block.cast("int"))
            .repartitionById(self.n_blocks, "block")
            .sortWithinPartitions("block", "slot", "id")
        )
        writer = sorted_points.write.options(**_BLOCK_WRITE_OPTIONS)
        writer.parquet(folder, partitionBy="block", compression="zstd")

    def _meet(
        self,
        routed_queries: DataFrame,
        query_counts: np.ndarray,
        compare_fn: CompareFn,
        schema: str,
    ) -> DataFrame:
        """Compare queries with blocks; each task buffers one block and streams its queries."""
        broadcast_cells = self.shared_cells
        tasks, n_tasks = self._tasks_of_blocks(query_counts)
        first_task = col("first_task")
        n_replicas = col("n_copies")
        # Use outer joins and explodes so that no inferred filter makes Spark evaluate a UDF twice.
        block_points = (
            self.points.frame.withColumn("slot", self.slot())
            .withColumn("block", floor(col("slot") / self.block_rows))
            .join(tasks, "block", "left")
            .withColumn(
                "task", explode_outer(sequence(first_task, first_task + n_replicas - 1))
            )
            .select("task", "slot", "id", "features")
        )
        routed_queries = (
            routed_queries.join(tasks, "block")
            .withColumn("task", first_task + pmod(F.hash("id"), n_replicas))
            .select("task", "id", "features", "reach")
        )

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            point_batches = []
            for batch in batches:
                n_points = pc.count(batch["slot"]).as_py()
                point_batches.append(batch.slice(0, n_points))
                if n_points < len(batch):
                    block = pa.Table.from_batches(point_batches).combine_chunks()
                    point_batches.clear()
                    query_batches = chain([batch.slice(n_points)], batches)
                    yield from (
                        compare_fn(Cells(**broadcast_cells.value), block, query_batches)
                        if block
                        else []
                    )
                    return

        return (
            block_points.unionByName(routed_queries, allowMissingColumns=True)
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions(asc_nulls_last("slot"))
            .mapInArrow(compare_partition, schema)
        )

    def _tasks_of_blocks(self, query_counts: np.ndarray) -> tuple[DataFrame, int]:
        """Allocate tasks to each block in proportion to its expected query count."""
        n_replicas = (
            np.ceil(query_counts / (QUERY_BLOCKS_PER_TASK * self.block_rows))
            .clip(1)
            .astype(int)
        )
        tasks = create_local_dataframe(
            self.points.spark,
            "block bigint, first_task int, n_copies int",
            np.arange(self.n_blocks),
            np.cumsum(n_replicas) - n_replicas,
            n_replicas,
        )
        return tasks, int(n_replicas.sum())

    def _trip(self, route_fn: RouteFn) -> Column:
        broadcast_cells = self.shared_cells
        block_rows = self.block_rows

        @arrow_udf("blocks array<bigint>, reach double")
        def route_queries(features: pa.Array) -> pa.Array:
            cells, routes = Cells(**broadcast_cells.value), []
            for chunk in iter_chunks(
                [features], max(len(cells.sample), cells.row_size)
            ):
                probe_mask, radii = route_fn(cells, to_matrix(chunk))
                blocks = _visited_blocks(cells, probe_mask, block_rows)
                routes.append(
                    pa.StructArray.from_arrays([blocks, radii], ["blocks", "reach"])
                )
            return pa.concat_arrays(routes)

        return route_queries("features")


def balanced_block_rows(n_points: int, max_rows: int = MAX_BLOCK_ROWS) -> int:
    """Return a block size small enough to fit in one task and to spread work across several."""
    n_blocks = max(MIN_BLOCKS, math.ceil(n_points / max_rows))
    return max(1, math.ceil(n_points / n_blocks))


def _visited_blocks(
    cells: Cells, probe_mask: np.ndarray, block_rows: int
) -> pa.ListArray:
    """For each row of `probe_mask`, return the distinct blocks that its probed cells overlap."""
    rows, cell_ids = np.nonzero(probe_mask & (cells.sizes > 0))
    first = cells.starts[cell_ids] // block_rows
    last = (cells.starts + cells.sizes - 1)[cell_ids] // block_rows
    # A row's cells are in slot order, so only a cell's first block can duplicate the previous one.
    first[1:] += (rows[1:] == rows[:-1]) & (first[1:] == last[:-1])
    spans = last - first + 1
    blocks = np.arange(spans.sum()) + np.repeat(
        first - (np.cumsum(spans) - spans), spans
    )
    return to_ragged_list_array(blocks, np.bincount(rows, spans, len(probe_mask)))
