"""End-to-end CLI tests, from the initial download to an incremental delivery."""

from __future__ import annotations

from pathlib import Path

import pytest

from countscape import queries
from countscape.cli import main
from countscape.plans.lake import Lake
from countscape.plans.restore import BRONZE_SOURCES, restore_lake
from countscape.queries import cohort_sql
from countscape.sources.snapshot import Snapshot
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(spark, lake, tmp_path_factory):
    """Provide a function that runs a CLI command on the lake and returns its report."""

    def run_command(command: str, *args: str):
        report_path = str(tmp_path_factory.mktemp(command) / "report")
        main([command, lake.base, *args, "--output", report_path])
        return spark.read.parquet(report_path)

    return run_command


def test_incremental_delivery_is_downloaded_verified_and_merged(
    spark, odd_data, lake, run, tmp_path
):
    snapshot = Snapshot(spark, odd_data)
    delivery_dir = str(tmp_path / "july")
    restore_lake(snapshot, *BRONZE_SOURCES, lake=lake)
    restore_lake(
        snapshot,
        "manifest",
        "carts",
        lake=Lake(spark, lake.base, delivery=delivery_dir),
    )
    run("silver")
    run("gold")
    run(
        "download",
        "--delivery",
        delivery_dir,
        "--portal-table",
        snapshot.path("portal_files"),
    )
    mismatches = run("verify", "--delivery", delivery_dir).filter("status != 'missing'")
    assert_rows_equal(
        mismatches.select("id", "status"),
        [("n1", "md5_mismatch"), ("n6", "size_mismatch")],
    )
    assert dict(run("update", "--delivery", delivery_dir).collect())["added"] == 3
    assert run("export").agg({"n_ids": "sum"}).first()[0] > 30

    (tmp_path / "cases.txt").write_text("k1\n")
    removed = run("withdraw", "--cases", str(tmp_path / "cases.txt")).filter(
        "layer = 'gold'"
    )
    assert removed.first().n_keys_removed == 2


def test_files_ingested_by_watch_are_queryable_from_another_database(
    spark, odd_data, lake, run
):
    restore_lake(Snapshot(spark, odd_data), "landing", "carts", lake=lake)
    run("watch")
    run("bronze")
    run("watch")
    result = run(
        "sql", "SELECT count(*) AS n FROM expression_bronze", "--database", "another"
    )
    spark.catalog.setCurrentDatabase("default")
    assert result.first().n == sum(
        len(file.rows) for file in brute_force.read_count_files(odd_data)
    )


def test_query_command_writes_full_result(spark, odd_data, tmp_path):
    main(["query", "study_records", odd_data, "--output", str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, cohort_sql.STUDY_RECORDS, odd_data)


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert (
        "knn_exact: Each sample's 15 nearest samples, exactly."
        in capsys.readouterr().out
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
