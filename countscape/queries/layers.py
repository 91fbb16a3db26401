"""Jobs that build and incrementally update the bronze, silver and gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countscape.operators import changes, clinical, expression, table_statistics
from countscape.plans import bronze, incremental, layers, withdrawals
from countscape.plans.lake import Lake
from countscape.plans.restore import BRONZE_SOURCES, restore_lake
from countscape.sources.files import list_files, with_recorded_times
from countscape.sources.portal import TablePortal
from countscape.sources.snapshot import Snapshot

# Default incremental cutoff: counts that landed at or after this time are treated as new.
NEW_SINCE = datetime(2024, 6, 1)


def bronze_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed count files into the long-format bronze table."""
    return bronze.load_expression(
        restore_lake(Snapshot(spark, data_dir), "landing")
    ).read()


def bronze_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the carts' sample sheets into a bronze table with normalized column names."""
    return bronze.load_sample_sheet(
        restore_lake(Snapshot(spark, data_dir), "carts")
    ).read()


def bronze_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the carts' clinical exports into a bronze table, keeping both `case_id` columns."""
    return bronze.load_clinical(restore_lake(Snapshot(spark, data_dir), "carts")).read()


def bronze_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the carts' JSON metadata into a nested bronze table."""
    return bronze.load_metadata(restore_lake(Snapshot(spark, data_dir), "carts")).read()


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, register and summarize all four bronze tables."""
    return bronze.load_all(restore_lake(Snapshot(spark, data_dir), "landing", "carts"))


def silver_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per sample, with aligned arrays of genes, counts and standardized counts."""
    return layers.build_expression(
        restore_lake(Snapshot(spark, data_dir), "expression")
    ).read()


def silver_clinical_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clinical records for each file's cases, matched against the sample sheet."""
    lake = restore_lake(
        Snapshot(spark, data_dir), "clinical", "metadata", "sample_sheet"
    )
    return layers.build_clinical_meta(lake).read()


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, register and compact both silver tables, and summarize them from version history."""
    lake = restore_lake(Snapshot(spark, data_dir), *BRONZE_SOURCES)
    return layers.describe_tables(layers.build_silver(lake)).drop("n_writes")


def gold_expressions_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then join each sample's expression arrays with its labels to build gold."""
    lake = restore_lake(Snapshot(spark, data_dir), *BRONZE_SOURCES)
    layers.build_silver(lake, tidy=False)
    return layers.build_gold(lake).read()


def manifest_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from manifest to gold table and summarize each gold sample."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore_lake(snapshot, "manifest", "carts")
    gold = layers.build_from_manifest(lake, TablePortal(snapshot.portal_files))
    return clinical.summarize_gold(gold.read())


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort, merge a delivery into it and report the changes to the gold table."""
    lake = restore_lake(Snapshot(spark, data_dir), *BRONZE_SOURCES, "landing", "carts")
    layers.build_silver(lake, tidy=False)
    layers.build_gold(lake)
    return incremental.apply_delivery(lake)


def withdraw_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete on-hold cases from all three layers and report row counts before and after."""
    lake = restore_lake(Snapshot(spark, data_dir), *BRONZE_SOURCES)
    layers.build_silver(lake, tidy=False)
    layers.build_gold(lake)
    on_hold_cases = clinical.cases_on_hold(lake.table("bronze", "clinical").read())
    return withdrawals.withdraw(lake, on_hold_cases)


def merge_new_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed count files into the cohort and report the outcome for each sample."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore_lake(snapshot, "expression", "landing")
    landed_files = with_recorded_times(
        list_files(spark, lake.landing), snapshot.landed_files
    )
    return incremental.summarize_merge(
        incremental.merge_landed_counts(lake, landed_files)
    )


def upsert_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly delivered metadata documents, keeping the latest version for each file."""
    return incremental.upsert_metadata(
        restore_lake(Snapshot(spark, data_dir), "metadata", "carts")
    )


def refresh_silver_expression(
    spark: SparkSession, data_dir: str, since: datetime = NEW_SINCE
) -> DataFrame:
    """Build silver from counts before `since`, then recompute only samples with newer counts."""
    counts = Snapshot(spark, data_dir).gene_counts
    lake = Lake.scratch(spark)
    baseline_counts = counts.filter(~expression.landed_since(since))
    lake.publish("silver", "expression", expression.pack_samples(baseline_counts))
    return incremental.refresh_expression(lake, counts, since)


def version_changes(
    spark: SparkSession, data_dir: str, since: datetime = NEW_SINCE
) -> DataFrame:
    """Diff two table versions to find summed counts added or changed at or after `since`."""
    counts = Snapshot(spark, data_dir).gene_counts
    table = Lake.scratch(spark).table("silver", "counts")
    baseline_counts = counts.filter(~expression.landed_since(since))
    old_commit = table.overwrite(
        expression.build_gene_arrays(baseline_counts), f"counts landed before {since}"
    )
    new_commit = table.overwrite(expression.build_gene_arrays(counts), "all counts")
    return changes.diff_counts(
        table.read(old_commit.version), table.read(new_commit.version)
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the null count, min/max and distinct count of each column in the flat bronze tables."""
    flat_table_names = ("expression", "sample_sheet", "clinical")
    lake = restore_lake(Snapshot(spark, data_dir), *flat_table_names)
    tables = {
        BRONZE_SOURCES[name]: lake.table("bronze", name) for name in flat_table_names
    }
    return bronze.store_column_statistics(lake, tables).read()


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column and row counts of each table in the loaded cohort."""
    snapshot = Snapshot(spark, data_dir)
    tables = {name: getattr(snapshot, name) for name in BRONZE_SOURCES.values()}
    return table_statistics.get_table_sizes(tables)
