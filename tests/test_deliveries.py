"""Tests that applying deliveries incrementally produces the same lake as a full rebuild."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from countscape.operators import clinical, expression
from countscape.operators.changes import diff_gold_tables
from countscape.plans import incremental
from countscape.plans.restore import BRONZE_SOURCES, restore_lake
from countscape.queries import layers, layers_sql
from countscape.schemas import LABEL_COLUMNS
from countscape.sources.snapshot import Snapshot
from tests import brute_force, snapshots
from tests.comparison import assert_rows_equal, run_sql


@pytest.fixture
def built(spark, odd_data, lake):
    restore_lake(
        Snapshot(spark, odd_data), *BRONZE_SOURCES, "landing", "carts", lake=lake
    )
    incremental.refresh_silver_and_gold(lake)
    return lake


def assert_gold_matches_full_rebuild(lake) -> None:
    bronze = {name: lake.table("bronze", name).read() for name in BRONZE_SOURCES}
    clinical_meta = clinical.build_clinical_meta(
        bronze["clinical"], bronze["metadata"], bronze["sample_sheet"]
    )
    rebuilt = clinical.build_gold_rows(
        expression.pack_samples(bronze["expression"]), clinical_meta
    )
    assert_rows_equal(
        lake.spark.table("countscape.expressions_clinical_gold"), rebuilt.collect()
    )


def compute_merged_tables(data_dir: str) -> dict[str, list[dict]]:
    """Compute the expected cohort tables after upserting the delivery, in pure Python."""

    def upsert(table_name: str, key: str, updates: list[dict]) -> list[dict]:
        update_keys = {row[key] for row in updates} - {None}
        unchanged_rows = [
            row
            for row in snapshots.read(data_dir, table_name)
            if row[key] not in update_keys
        ]
        return unchanged_rows + [row for row in updates if row[key] in update_keys]

    counts = [
        {"id": file.id, "gene_id": gene, "counts": count}
        for file in brute_force.read_count_files(data_dir)
        for gene, count in file.rows
    ]
    incoming_metadata = run_sql(layers_sql.METADATA_DOCUMENTS, data_dir).to_pylist()
    existing_metadata = snapshots.read(data_dir, "file_metadata")

    def get_latest_timestamp(documents: list[dict], file_id: str) -> list[str]:
        timestamps = (
            row["updated_datetime"] or ""
            for row in documents
            if row["file_id"] == file_id
        )
        return sorted(timestamps)[-1:]

    metadata_updates = [
        row
        for row in incoming_metadata
        if get_latest_timestamp(incoming_metadata, row["file_id"])
        > get_latest_timestamp(existing_metadata, row["file_id"])
    ]
    sample_sheet_rows = run_sql(layers_sql.SAMPLE_SHEET_ROWS, data_dir).to_pylist()
    clinical_rows = brute_force.read_tsv_rows(data_dir, "clinical.tsv")
    return {
        "gene_counts": upsert("gene_counts", "id", counts),
        "sample_sheet": upsert("sample_sheet", "file_id", sample_sheet_rows),
        "clinical": upsert("clinical", "case_id0", clinical_rows),
        "file_metadata": upsert("file_metadata", "file_id", metadata_updates),
    }


def compute_gold_samples(data_dir: str) -> tuple[dict, dict]:
    """Return each gold sample's gene and count arrays, and its row count per label combination."""
    arrays, labels = {}, defaultdict(Counter)
    for row in run_sql(layers_sql.GOLD_ROWS, data_dir).to_pylist():
        arrays[row["id"]] = row["gene_id"], row["counts_arr"]
        labels[row["id"]][tuple(row[name] for name in LABEL_COLUMNS)] += 1
    return arrays, labels


def test_delivery_report_lists_change_type_per_gold_sample(spark, data, tmp_path):
    old_arrays, old_labels = compute_gold_samples(data)
    new_arrays, new_labels = compute_gold_samples(
        snapshots.write(tmp_path, **compute_merged_tables(data))
    )
    expected = []
    for sample_id in old_arrays | new_arrays:
        change_flags = {
            "added": sample_id not in old_arrays,
            "removed": sample_id not in new_arrays,
            "recounted": old_arrays.get(sample_id) != new_arrays.get(sample_id),
            "relabeled": old_labels[sample_id] != new_labels[sample_id],
            "kept": True,
        }
        change_type = max(change_flags, key=change_flags.get)
        expected.append(
            (
                sample_id,
                change_type,
                old_labels[sample_id].total(),
                new_labels[sample_id].total(),
            )
        )
    assert_rows_equal(layers.apply_delivery(spark, data), expected)


def test_empty_delivery_preserves_sample_linked_only_by_older_metadata(spark, tmp_path):
    data_dir = snapshots.write(
        tmp_path,
        gene_counts=[("s", "G1", 1, snapshots.JUNE)],
        sample_sheet=[("s", "STUDY-A")],
        clinical=[{"case_id0": "first", "project_id": "STUDY-A"}],
        file_metadata=[
            snapshots.make_metadata_document("s", ["first"], "2023-01"),
            snapshots.make_metadata_document("s", ["second"], "2023-02"),
        ],
    )
    lake = restore_lake(Snapshot(spark, data_dir), *BRONZE_SOURCES, "landing", "carts")
    gold_table = incremental.refresh_silver_and_gold(lake)
    assert_rows_equal(incremental.apply_delivery(lake), [("s", "kept", 1, 1)])
    assert_rows_equal(gold_table.read(), gold_table.read(0).collect())


def test_apply_delivery_recomputes_only_delivered_samples_and_is_idempotent(
    built, odd_data
):
    incremental.apply_delivery(built)
    assert_gold_matches_full_rebuild(built)
    delivered_ids = {
        (file.id,) for file in brute_force.read_count_files(odd_data) if file.rows
    }
    assert_rows_equal(
        built.table("silver", "expression").added_after(0).select("id"), delivered_ids
    )
    assert_rows_equal(
        incremental.apply_delivery(built).select("change").distinct(), [("kept",)]
    )


def test_incremental_refresh_propagates_appends_deletes_and_label_updates(built):
    counts_table = built.table("bronze", "expression")
    clinical_table = built.table("bronze", "clinical")
    gold_table = built.table("gold", "expressions-clinical")
    counts_table.append(counts_table.read().filter("id = 's05'"))
    null_gene_id = lit(None).cast("string")
    counts_table.upsert(
        counts_table.read().filter("id = 's06'").withColumn("gene_id", null_gene_id),
        "id",
    )
    case_rows = clinical_table.read().filter("case_id0 = 'c14'")
    clinical_table.upsert(case_rows.withColumn("race", lit("other")), "case_id0")

    changes = diff_gold_tables(
        gold_table.read(), incremental.refresh_silver_and_gold(built).read()
    )
    assert_gold_matches_full_rebuild(built)
    assert_rows_equal(
        changes.filter("change != 'kept'"),
        [
            ("s05", "recounted", 1, 1),
            ("s06", "removed", 1, 0),
            ("s14", "relabeled", 1, 1),
        ],
    )
    assert_rows_equal(gold_table.added_after(0).select("id"), [("s05",), ("s14",)])
    assert incremental.refresh_silver_and_gold(built).version().version == 1


def test_source_overwrite_triggers_full_rebuild(built):
    counts_table = built.table("bronze", "expression")
    counts_table.overwrite(counts_table.read().filter("id > 's10'"))
    assert incremental.refresh_silver_and_gold(built).version().operation == "overwrite"
    assert_gold_matches_full_rebuild(built)
