"""Delete withdrawn patients and all their samples from the bronze, silver and gold tables.

Only current table versions are affected. Earlier versions, raw files and fitted embeddings still
contain the data.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from countscape.operators import clinical
from countscape.operators.joins import join_lookup
from countscape.plans.lake import Lake
from countscape.session import run_concurrently
from countscape.sources.tables import Table

# Deletion key for each table: either a case id (case_id0) or a file id.
KEYS = {
    ("bronze", "expression"): "id",
    ("bronze", "sample_sheet"): "file_id",
    ("bronze", "clinical"): "case_id0",
    ("bronze", "metadata"): "file_id",
    ("silver", "expression"): "id",
    ("silver", "clinical-meta"): "file_id",
    ("gold", "expressions-clinical"): "id",
}


def withdraw(lake: Lake, cases: DataFrame) -> DataFrame:
    """Delete rows for each `case_id` in `cases` and for all files linked to it in the metadata.

    The ids are first recorded in withdrawals/cases and withdrawals/files, and every run deletes all
    recorded ids. This lets an interrupted run be retried after the links have been deleted, and
    lets a rerun remove rows reintroduced by a later delivery. Returns each table's row counts
    before and after deletion, and the number of keys removed.
    """
    all_cases = _record_withdrawn_ids(
        lake.table("withdrawals", "cases"), cases.select("case_id")
    )
    links = clinical.case_links(lake.table("bronze", "metadata").read())
    linked_files = join_lookup(links, all_cases, "case_id", "left_semi").select(
        "file_id"
    )
    all_files = _record_withdrawn_ids(lake.table("withdrawals", "files"), linked_files)
    delete_tasks = [
        partial(
            _delete_and_audit,
            lake,
            *table,
            (all_cases if key == "case_id0" else all_files).toDF(key),
        )
        for table, key in KEYS.items()
    ]
    return reduce(DataFrame.union, run_concurrently(lake.spark, delete_tasks))


def _record_withdrawn_ids(table: Table, ids: DataFrame) -> DataFrame:
    all_ids = ids.union(table.read()) if table.latest() else ids
    table.overwrite(all_ids.dropna().distinct(), "recording withdrawals")
    return table.read()


def _delete_and_audit(lake: Lake, layer: str, name: str, keys: DataFrame) -> DataFrame:
    table, (key,) = lake.table(layer, name), keys.columns
    before = table.read()
    if not table.look_up(keys).isEmpty():
        table.replace(keys, before.limit(0), "withdrawing cases")
    is_after = col("remains")
    before_and_after = before.select(key, lit(False)).union(
        table.read().select(key, lit(True))
    )
    return (
        before_and_after.toDF("key", "remains")
        .groupBy("key")
        .agg(count_if(~is_after).alias("n_before"), count_if(is_after).alias("n_after"))
        .agg(
            lit(layer).alias("layer"),
            lit(name).alias("name"),
            F.sum("n_before").alias("n_before"),
            F.sum("n_after").alias("n_after"),
            count_if(col("n_after") == 0).alias("n_keys_removed"),
        )
        .fillna(0)
    )
