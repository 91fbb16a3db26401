"""Spark session configuration, shared scratch storage and lineage truncation helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

ROWS_PER_PARTITION = 100_000


def build_session(
    app_name: str = "countscape",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Settings not specified here come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return _tune_session(builder.getOrCreate())


def _tune_session(spark: SparkSession) -> SparkSession:
    """Apply defaults tuned for count data without overriding existing session settings."""
    defaults = {
        # A count row takes two bytes in Parquet, so the default minimum split holds 2 million rows.
        "spark.sql.files.openCostInBytes": 256 * 1024,
        # Each sample has its own directory, which would otherwise get its own listing task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_slots(
            spark
        ),
        # Samples a task buffers on heap before switching to sort-based aggregation, which can spill.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 16,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))
    return spark


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="countscape-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Checkpoint `df` and return it, followed by the metric values observed in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(str(i)) for i, metric in enumerate(metrics)]
    checkpointed = checkpoint(df.observe(observation, *aliased_metrics))
    return checkpointed, *(observation.get[str(i)] for i in range(len(metrics)))


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Write `df` to a scratch Parquet table and return the table and its row count.

    Use this instead of `checkpoint` for iterative joins. A checkpoint inherits its plan's size
    estimate, which every join squares, whereas a table gives the optimizer its actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    observation = Observation()
    df.observe(observation, count("*").alias("n_rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["n_rows"]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection and accumulate over materialized steps.
    """
    return _temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def sized_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Within this context, scale the shuffle partition count to `n_rows` narrow rows.

    A fixed partition count is too low for large inputs, while on small inputs the overhead of
    opening one file per partition dominates task time.
    """
    n_partitions = max(get_task_slots(spark), 1 + n_rows // ROWS_PER_PARTITION)
    return _temporary_conf(spark, "spark.sql.shuffle.partitions", str(n_partitions))


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def create_local_dataframe(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a small DataFrame from in-memory columns.

    Spark knows its size and can scan it without Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
