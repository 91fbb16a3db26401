"""Test physical plan properties that query results on small datasets cannot reveal."""

from __future__ import annotations

import re

import pytest

from countscape.operators import clinical, expression
from countscape.operators.matrix import CountMatrix
from countscape.queries import cohort, genes, neighbors, samples
from countscape.sources.snapshot import Snapshot


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.fixture
def snapshot(spark, small_data):
    return Snapshot(spark, small_data)


def test_pack_samples_shuffles_once_avoids_udfs_and_prunes_columns(snapshot):
    packed = expression.pack_samples(snapshot.gene_counts)
    assert get_shuffle_keys(packed) == ["id"]
    assert not re.search("Python|Arrow|Window", get_physical_plan(packed))
    assert (
        "ReadSchema: struct<id:string,gene_id:string,counts:int>"
        in get_physical_plan(packed)
    )
    assert "PushedFilters: [IsNotNull(gene_id)]" in get_physical_plan(packed)


def test_standardize_rows_does_not_shuffle(snapshot):
    assert get_shuffle_keys(expression.standardize_rows(snapshot.gene_counts)) == []


def test_label_join_does_not_shuffle_dense_rows(snapshot):
    projects = clinical.sample_projects(snapshot.sample_sheet).hint("merge")
    plan = get_physical_plan(
        CountMatrix.from_counts(snapshot.gene_counts).join(projects).profiles()
    )
    assert (
        plan.index("MapInArrow") < plan.index("SortMergeJoin") < plan.index("Exchange")
    )


def test_counts_are_scanned_once_unless_ids_are_skewed(snapshot):
    counts = snapshot.gene_counts
    for df in (
        expression.pack_samples(counts),
        CountMatrix.from_counts(counts).profiles(),
    ):
        assert get_physical_plan(df).count("FileScan") == 1
    assert (
        get_physical_plan(
            expression.preaggregate_skewed_ids(counts, max_rows=1500)
        ).count("FileScan")
        == 2
    )


def test_summarize_samples_scans_once_without_sort_or_collect_list(snapshot):
    plan = get_physical_plan(expression.summarize_samples(snapshot.gene_counts))
    assert plan.count("FileScan") == 1
    assert not re.search("collect_list|Sort", plan)


def test_matrix_from_packed_samples_scans_once_without_shuffle(snapshot, lake):
    silver = lake.publish(
        "silver", "expression", expression.pack_samples(snapshot.gene_counts)
    )
    plan = get_physical_plan(CountMatrix.from_samples(silver.read()).profiles())
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|norm_counts_arr", plan)


def test_reading_snapshot_does_not_modify_session_config(spark, small_data):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Snapshot(session, small_data).gene_counts.first()
    assert session.conf.getAll == conf_before


def test_case_links_prunes_nested_metadata_schema(snapshot):
    plan = get_physical_plan(clinical.case_links(snapshot.file_metadata))
    assert "associated_entities:array<struct<case_id:string>>>" in plan


@pytest.mark.parametrize(
    "query",
    [
        neighbors.fuzzy_graph,
        samples.near_duplicate_samples,
        samples.feature_label_table,
        genes.gene_covariance,
        genes.project_marker_genes,
        cohort.stratified_browser_sample,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_join_and_no_single_partition(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
