"""Tests for versioned tables: commit semantics and isolation of failed or concurrent writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, xxhash64

from countscape.plans.lake import Lake
from countscape.sources import tables
from countscape.sources.storage import Storage
from tests.comparison import assert_rows_equal


@pytest.fixture
def table(lake):
    return lake.table("silver", "test-rows")


@pytest.fixture
def rows(spark):
    def make_df(*values):
        return spark.createDataFrame(list(values), "id string, n int").coalesce(1)

    return make_df


def test_read_raises_before_first_commit(table, rows):
    table.stage(rows(("a", 1)))
    assert table.latest() is None
    with pytest.raises(LookupError):
        table.read()


def test_all_versions_are_readable_and_latest_is_registered_in_catalog(
    spark, table, rows
):
    table.overwrite(rows(("a", 1)), "first")
    table.overwrite(rows(), "none")
    table.append(rows(("b", 2), (None, None)), "more")
    table.append(rows(("b", 2)))
    assert_rows_equal(table.read(0), [("a", 1)])
    assert_rows_equal(table.read(1), [])
    assert_rows_equal(
        spark.table("countscape.test_rows_silver"), [("b", 2), ("b", 2), (None, None)]
    )
    assert_rows_equal(
        table.history().select("version", "operation", "message", "rows_written"),
        [
            (0, "overwrite", "first", 1),
            (1, "overwrite", "none", 0),
            (2, "append", "more", 2),
            (3, "append", None, 1),
        ],
    )


def test_latest_version_is_resolved_across_many_commits(lake, rows):
    table = lake.table("reports", "many")
    staged = table.stage(rows(("a", 1)))
    for expected_version in range(20):
        assert (
            table.commit(staged, "overwrite", table.latest()).version
            == expected_version
        )


def test_failed_write_does_not_create_version(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(rows(("b", 2)).withColumn("id", raise_error("lost")))
    assert table.version().version == 0
    assert_rows_equal(spark.table(table.catalog_name), [("a", 1)])


def test_concurrent_commit_with_stale_base_version_fails(table, rows):
    base_version = table.overwrite(rows(("a", 1)))
    staged = table.stage(rows(("late", 1)))
    table.overwrite(rows(("early", 1)))
    with pytest.raises(FileExistsError):
        table.commit(staged, "overwrite", base_version)
    assert_rows_equal(table.read(), [("early", 1)])


def test_append_rejects_schema_mismatch(table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(ValueError):
        table.append(rows(("b", 2)).withColumn("n", col("n").cast("string")))


def test_upsert_is_last_write_wins_and_preserves_previous_files(spark, table, rows):
    table.overwrite(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    original_files = set(table.read().inputFiles())
    table.upsert(rows(("a", 6), ("d", 7), (None, 8)), "id")
    table.append(rows(("a", 9)))
    assert table.upsert(rows(("d", 10)), "id").rows_written == 7
    expected = [("a", 6), ("a", 9), ("b", 3), ("c", 4), (None, 5), (None, 8), ("d", 10)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.table(table.catalog_name), expected)
    assert original_files == set(table.read(0).inputFiles())


def test_upsert_on_any_key_rewrites_table_to_single_directory(spark, table, rows):
    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)))
    for row, key in [
        (("a", 4), "id"),
        (("b", 5), "id"),
        (("c", 6), "id"),
        (("d", 4), "n"),
    ]:
        (data_dir,) = table.upsert(rows(row), key).paths
        assert_rows_equal(spark.read.parquet(data_dir), table.read().collect())
    assert_rows_equal(table.read(), [("b", 5), ("c", 6), ("d", 4)])
    assert_rows_equal(table.added_after(1), [("b", 5), ("c", 6), ("d", 4)])


def test_commit_lists_only_new_paths_and_omits_file_names(
    spark, table, rows, monkeypatch
):
    initial = table.overwrite(
        spark.range(40, numPartitions=40).selectExpr("string(id)", "1 AS n")
    )
    original_measure = Storage.measure
    measured_paths = []

    def record_and_measure(storage, location):
        measured_paths.append(location)
        return original_measure(storage, location)

    monkeypatch.setattr(Storage, "measure", record_and_measure)
    appended = table.append(rows(("40", 2)))
    upserted = table.upsert(rows(("7", 2)), "id")
    assert (initial.n_files, appended.n_files) == (40, 41)
    assert upserted.n_files == len(table.read().inputFiles())
    assert set(measured_paths).isdisjoint(initial.paths)
    assert ".parquet" not in repr(upserted)


def test_replace_deletes_keys_without_replacement_rows(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)))
    table.replace(rows(("a", 0), ("b", 0)).select("id"), rows(("b", 4)))
    assert_rows_equal(table.read(), [("b", 4), ("c", 3)])


def test_deleted_rows_are_absent_from_new_version_files(spark, table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    version = table.replace(rows(("a", 0)).select("id"), rows())
    assert_rows_equal(spark.read.parquet(*version.paths), [("b", 2)])


def test_added_after_tracks_new_rows_until_overwrite(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    table.upsert(rows(("a", 3)), "id")
    table.append(rows(("c", 4)))
    table.compact()
    assert table.added_after(-1) is None
    assert_rows_equal(table.added_after(0), [("a", 3), ("c", 4)])
    assert_rows_equal(table.added_after(2), [])
    table.overwrite(rows(("d", 5)))
    assert table.added_after(2) is None


def test_upsert_handles_special_characters_in_adopted_file_names(table, rows, tmp_path):
    rows(("a", 1)).write.parquet(str(tmp_path / "old"))
    next((tmp_path / "old").glob("*.parquet")).rename(
        tmp_path / "old" / "é 100%.parquet"
    )
    table.adopt(str(tmp_path / "old"), rows().schema)
    table.upsert(rows(("a", 2)), "id")
    assert_rows_equal(table.read(), [("a", 2)])


@pytest.mark.parametrize("max_filter_keys", [1, 1000])
def test_look_up_pushes_down_filter_for_small_key_sets(
    table, rows, monkeypatch, max_filter_keys
):
    monkeypatch.setattr(tables, "MAX_FILTER_KEYS", max_filter_keys)
    table.overwrite(rows(("a", 1), ("b", 2)).union(rows(("c", 3), (None, 4))))
    result = table.look_up(rows(("a", 0), ("a", 0), ("z", 0), (None, 0)).select("id"))
    assert_rows_equal(result, [("a", 1)])
    is_pushed_down = (
        "PushedFilters: [In(id"
        in result._jdf.queryExecution().executedPlan().toString()
    )
    assert is_pushed_down == (max_filter_keys > 1)
    assert_rows_equal(table.look_up(rows().select("id")), [])


def test_compaction_merges_small_files_and_keeps_large_ones(spark, table):
    large_df = spark.range(20_000, numPartitions=1).select(xxhash64("id").alias("id"))
    table.overwrite(large_df)
    table.append(spark.range(12, numPartitions=12))
    before = table.append(spark.range(12, 13, numPartitions=1))
    after = table.compact(target_bytes=100_000)
    assert (before.n_files, after.n_files, after.rows_written) == (14, 2, 13)
    assert_rows_equal(table.read(), large_df.union(spark.range(13)).collect())
    assert table.compact(target_bytes=100_000).paths == after.paths


def test_analyze_writes_column_statistics_to_catalog(spark, table, rows):
    table.overwrite(rows(("a", 1), ("b", 7)))
    table.analyze()
    column_stats = dict(
        spark.sql(f"DESCRIBE EXTENDED {table.catalog_name} n").collect()
    )
    assert column_stats["max"] == "7"


def test_publish_does_not_overwrite_existing_managed_table(spark, tmp_path, rows):
    lake = Lake(spark, str(tmp_path), "with_managed_table")
    rows(("mine", 1)).write.saveAsTable("with_managed_table.taken_gold")
    with pytest.raises(ValueError):
        lake.publish("gold", "taken", rows(("a", 1)))
    assert_rows_equal(spark.table("with_managed_table.taken_gold"), [("mine", 1)])


def test_scratch_lakes_use_unique_databases_under_checkpoint_dir(spark):
    first = Lake.scratch(spark)
    second = Lake.scratch(spark)
    assert len({first.database, second.database, "countscape"}) == 3
    assert Path(first.base).parent == Path(spark.sparkContext.getCheckpointDir())
