"""Incrementally updates stored tables from a new delivery, without a full rebuild.

Each job commits one new table version and is idempotent: rerunning it leaves the rows unchanged.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from countscape.operators import changes, clinical, expression, metadata
from countscape.operators.joins import join_lookup
from countscape.plans import bronze, layers
from countscape.plans.lake import Lake
from countscape.session import checkpoint, run_concurrently
from countscape.sources import carts, count_files
from countscape.sources.tables import Table, get_current_versions


def apply_delivery(lake: Lake) -> DataFrame:
    """Merge the landed files and carts into an existing lake, and propagate the changes to gold.

    Returns a per-sample diff of the gold table.
    """
    gold_before = lake.table("gold", "expressions-clinical").read()
    merges = (merge_landed_counts, merge_metadata, merge_sample_sheets, merge_clinical)
    run_concurrently(lake.spark, [partial(merge, lake) for merge in merges])
    return changes.diff_gold_tables(gold_before, refresh_silver_and_gold(lake).read())


def merge_landed_counts(lake: Lake, landed: DataFrame | None = None) -> Table:
    """Upsert count files from the landing folder, or its given listing, into bronze/expression.

    New rows replace all existing rows of a sample. If its new file is invalid, the old rows remain.
    """
    table = lake.table("bronze", "expression")
    ledger = bronze.file_ledger(lake)
    screened_files = bronze.screen_count_files(lake, landed)
    ledger.upsert(
        bronze.ledger_entries(screened_files), "path", "merging landed count files"
    )
    incoming = count_files.read_counts(screened_files).select(*table.read().columns)
    table.upsert(
        incoming, "id", "merging landed count files", get_current_versions([ledger])
    )
    return table


def summarize_merge(table: Table) -> DataFrame:
    """Return each id's totals and action in a counts table whose last commit was a merge."""
    prev_version = table.version().version - 1
    totals = (
        table.read()
        .groupBy("id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("counts").alias("total_counts"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    summary = _with_actions(
        totals, table.read(prev_version), table.added_after(prev_version), "replaced"
    )
    return summary.select("id", "action", "n_rows", "total_counts", "last_landed_at")


def merge_sample_sheets(lake: Lake) -> Table:
    """Upsert the carts' sample sheets into bronze/sample_sheet, keyed by file."""
    incoming = carts.read_sample_sheets(lake.spark, lake.carts)
    return _upsert_records(lake.table("bronze", "sample_sheet"), incoming, "file_id")


def merge_clinical(lake: Lake) -> Table:
    """Upsert the carts' clinical exports into bronze/clinical, keyed by case."""
    incoming = carts.read_clinical(lake.spark, lake.carts)
    return _upsert_records(lake.table("bronze", "clinical"), incoming, "case_id0")


def merge_metadata(lake: Lake) -> Table:
    """Upsert the carts' metadata documents for files that are new or have a newer timestamp.

    Every other file keeps all of its documents, since each of them links it to its cases.
    """
    table = lake.table("bronze", "metadata")
    incoming = checkpoint(carts.read_metadata(lake.spark, lake.carts))
    changed = metadata.classify_revisions(table.read(), incoming).filter(
        col("action") != "kept"
    )
    return _upsert_records(
        table, join_lookup(incoming, changed, "file_id", "left_semi"), "file_id"
    )


def upsert_metadata(lake: Lake) -> DataFrame:
    """Merge the carts' metadata into bronze/metadata, keeping only each file's latest documents.

    Returns each file's action, its document timestamp and the cases that its documents reference.
    """
    table = lake.table("bronze", "metadata")
    existing = table.read()
    incoming = checkpoint(carts.read_metadata(lake.spark, lake.carts))
    revisions = checkpoint(metadata.classify_revisions(existing, incoming))
    latest_documents = metadata.select_latest_documents(existing, incoming, revisions)
    table.overwrite(latest_documents, "keeping the latest documents")
    return metadata.with_case_ids(revisions, table.read())


def refresh_expression(lake: Lake, counts: DataFrame, since: datetime) -> DataFrame:
    """Recompute the samples of silver/expression with counts that landed at or after `since`.

    Use this for counts stored outside the lake; for its bronze table, see `refresh_silver_and_gold`.
    Returns the table's rows, each with its `action`: 'updated', 'inserted' or 'kept'.
    """
    table = lake.table("silver", "expression")
    existing = table.read()
    affected_ids = checkpoint(
        expression.get_counted_ids(counts.filter(expression.landed_since(since)))
    )
    affected_counts = join_lookup(counts, affected_ids, "id", "left_semi")
    table.upsert(
        expression.pack_samples(affected_counts),
        "id",
        f"adding counts landed since {since}",
    )
    return _with_actions(table.read(), existing, affected_ids, "updated")


def refresh_silver_and_gold(lake: Lake) -> Table:
    """Incrementally refresh silver and gold from bronze, and return the gold table.

    Changed samples are identified from table history, and only those are recomputed. A table that
    does not exist yet, or whose source was overwritten, is built in full.
    """
    jobs = [
        partial(_sync_expression, lake),
        partial(layers.build_clinical_meta, lake, True),
    ]
    samples, meta = run_concurrently(lake.spark, jobs)
    return _sync_gold(lake, samples, meta)


def _sync_expression(lake: Lake) -> Table:
    counts = lake.table("bronze", "expression")
    samples = lake.table("silver", "expression")
    input_versions = get_current_versions([counts])
    added_rows = counts.added_after(samples.consumed(counts.source_name))
    if added_rows is None or samples.has_consumed(input_versions):
        return layers.build_expression(lake, resume=True)
    affected_ids = checkpoint(added_rows.select("id").distinct())
    packed = expression.pack_samples(counts.look_up(affected_ids))
    samples.replace(affected_ids, packed, "catching up with bronze", input_versions)
    return samples


def _sync_gold(lake: Lake, samples: Table, meta: Table) -> Table:
    gold = lake.table("gold", "expressions-clinical")
    input_versions = get_current_versions([samples, meta])
    updated_samples = samples.added_after(gold.consumed(samples.source_name))
    if updated_samples is None or gold.has_consumed(input_versions):
        return layers.build_gold(lake, resume=True)
    # Compare labels without the array columns, which account for nearly all of the table's size.
    labels = clinical.build_gold_rows(samples.read().select("id"), meta.read())
    relabeled_ids = changes.find_changed_ids(
        gold.read().select(*labels.columns), labels
    )
    affected_ids = checkpoint(
        updated_samples.select("id").union(relabeled_ids).distinct()
    )
    gold_rows = clinical.build_gold_rows(samples.look_up(affected_ids), meta.read())
    gold.replace(affected_ids, gold_rows, "catching up with silver", input_versions)
    return gold


def _upsert_records(table: Table, incoming: DataFrame, key: str) -> Table:
    """Upsert by `key`, dropping rows with a null key and filling missing columns with nulls."""
    aligned = (
        table.read()
        .limit(0)
        .unionByName(incoming.dropna(subset=key), allowMissingColumns=True)
    )
    table.upsert(aligned, key, "merging the carts' exports")
    return table


def _with_actions(
    samples: DataFrame, existing: DataFrame, incoming: DataFrame, matched_action: str
) -> DataFrame:
    existing_ids = existing.select("id", lit(matched_action).alias("action")).distinct()
    actions = (
        incoming.select("id")
        .distinct()
        .join(existing_ids, "id", "left")
        .fillna({"action": "inserted"})
    )
    return join_lookup(samples, actions, "id", "left").fillna({"action": "kept"})
