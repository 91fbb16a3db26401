"""Test side effects, restarts and idempotency of the data lake layer jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from countscape.operators import clinical, expression
from countscape.operators.matrix import CountMatrix
from countscape.plans import incremental, matrices
from countscape.plans.restore import restore_lake
from countscape.sources import carts
from countscape.sources.matrix_files import read_matrix_files
from countscape.sources.snapshot import Snapshot
from tests import snapshots
from tests.comparison import assert_rows_equal


@pytest.fixture
def snapshot(spark, odd_data):
    return Snapshot(spark, odd_data)


def test_matrix_from_packed_samples_matches_long_format(snapshot):
    long_matrix = CountMatrix.from_counts(snapshot.gene_counts)
    packed_matrix = CountMatrix.from_samples(
        expression.pack_samples(snapshot.gene_counts)
    )
    assert packed_matrix.genes == long_matrix.genes
    assert_rows_equal(packed_matrix.dense_rows(), long_matrix.dense_rows().collect())
    with pytest.raises(ValueError):
        CountMatrix.from_counts(snapshot.gene_counts, max_genes=3)


def test_read_tsv_handles_many_distinct_headers(spark, tmp_path):
    for idx in range(70):
        (tmp_path / f"cart{idx}").mkdir()
        (tmp_path / f"cart{idx}" / "x.tsv").write_text(f"own{idx}\tid\nyes\t{idx}\n")
    df = carts.read_tsv(spark, str(tmp_path), "x.tsv", ["id", "absent"])
    expected = [(str(idx), "yes" if idx == 69 else None, None) for idx in range(70)]
    assert_rows_equal(df.select("id", "own69", "absent"), expected)


@pytest.mark.parametrize(
    ("job", "name", "parts"),
    [
        (incremental.merge_landed_counts, "expression", ("expression", "landing")),
        (incremental.upsert_metadata, "metadata", ("metadata", "carts")),
    ],
)
def test_incremental_merge_is_idempotent(snapshot, lake, job, name, parts):
    table = restore_lake(snapshot, *parts, lake=lake).table("bronze", name)
    job(lake)
    job(lake)
    assert table.version().version == 2
    assert table.read(1).exceptAll(table.read(2)).isEmpty()
    assert table.read(1).count() == table.read(2).count()


def test_publish_matrix_writes_gene_table(snapshot, lake):
    matrices.publish_matrix(lake, CountMatrix.from_counts(snapshot.gene_counts))
    genes = lake.spark.table("countscape.matrix_genes_gold")
    assert_rows_equal(genes, enumerate(sorted(snapshots.GENES)))


def test_export_round_trips_and_replaces_previous_export(snapshot, lake):
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    projects = clinical.sample_projects(snapshot.sample_sheet)
    matrices.export_by_project(lake, matrix, projects.limit(1))
    export_path = matrices.export_by_project(lake, matrix, projects)
    assert matrices.get_latest_export_path(lake) == export_path

    expected = (
        matrix.dense_counts()
        .join(projects, "id")
        .select("project_id", "id", "counts_arr")
    )
    assert_rows_equal(read_matrix_files(lake.spark, export_path), expected.collect())
    files = list(Path(export_path.removeprefix("file:")).glob("*/*.csv"))
    assert (
        len({file.parent for file in files})
        == expected.select("project_id").distinct().count()
    )
    for file in files:
        header, *lines = (line.split("\t") for line in file.read_text().splitlines())
        assert header[0] == "id"
        assert {len(header), *map(len, lines)} == {1 + len(matrix.genes)}
