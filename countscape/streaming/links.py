"""Confirm file-case-project links by joining two streams that can arrive in any order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from countscape.plans.lake import Lake
from countscape.streaming.runner import start

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def confirm_links(
    lake: Lake,
    metadata_df: DataFrame,
    sample_sheet_df: DataFrame,
    clinical_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each (file_id, case_uuid, project_id) to silver/file-case-links exactly once.

    A link requires a streamed metadata document with the case, a streamed sample sheet row with the
    project, and a row of the static `clinical_df` with both. Either stream can be arbitrarily late,
    so there is no watermark. Both are deduplicated before the stream-stream join, which limits its
    state to one small row per distinct link and sheet entry, and makes its output distinct. State
    is never evicted, so it is kept off-heap in RocksDB unless the session configures another store.
    """
    links_table = lake.table("silver", "file-case-links")
    case_projects_df = clinical_df.select(
        col("case_id0").alias("case_uuid"), "project_id"
    ).distinct()
    candidate_links_df = (
        metadata_df.select(
            "file_id", explode("associated_entities.case_id").alias("case_uuid")
        )
        .join(case_projects_df, "case_uuid")
        .dropna()
        .dropDuplicates()
    )
    file_projects_df = (
        sample_sheet_df.select("file_id", "project_id").dropna().dropDuplicates()
    )
    confirmed_df = candidate_links_df.join(file_projects_df, ["file_id", "project_id"])

    def process_batch(batch_df: DataFrame, batch_inputs: dict[str, int]) -> None:
        if links_table.has_consumed(batch_inputs):
            # A replayed micro-batch must still be computed to restore the join state.
            batch_df.write.format("noop").mode("append").save()
        else:
            links_table.append(
                batch_df.select("file_id", "case_uuid", "project_id"),
                "adding links",
                batch_inputs,
            )

    with _use_rocksdb_state_store(lake.spark):
        return start(
            lake,
            "file-case-links",
            confirmed_df,
            process_batch,
            trigger_interval,
            growing=[links_table],
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults only temporarily, since a query copies the session config on start."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
