"""Test error bounds of approximate and sampled results, and correctness of their exact columns."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from countscape.operators.sampling import stratified_sample
from countscape.queries import cohort, genes, layers
from tests import brute_force, snapshots


def test_approx_gene_quantiles_are_within_rank_tolerance(spark, data):
    counts_by_gene = defaultdict(list)
    for row in brute_force.read_valid_count_rows(data):
        counts_by_gene[row["gene_id"]].append(row["counts"])
    rows = genes.approx_gene_quantiles(spark, data).collect()
    assert sorted(row.gene_id for row in rows) == sorted(counts_by_gene)
    for row in rows:
        counts = np.sort(counts_by_gene[row.gene_id])
        assert (row.n_values, row.min_count, row.max_count) == (
            len(counts),
            counts[0],
            counts[-1],
        )
        for percentile in (25, 50, 75, 99):
            ranks = np.flatnonzero(counts == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(counts)).min()
                <= 0.01 * len(counts) + 1
            )


def test_approx_detected_samples_are_within_five_percent(spark, data):
    projects = brute_force.get_min_value_per_file(data, "project_id")
    detections = defaultdict(list)
    for row in brute_force.read_valid_count_rows(data):
        if row["counts"] > 0:
            detections["project", projects.get(row["id"]), row["gene_id"]].append(
                row["id"]
            )
            detections["all", None, row["gene_id"]].append(row["id"])
    rows = genes.approx_detected_samples(spark, data).collect()
    assert Counter(row[:3] for row in rows) == Counter(detections.keys())
    for row in rows:
        ids = detections[row[:3]]
        assert row.n_rows == len(ids)
        assert row.n_ids == pytest.approx(len(set(ids)), rel=0.05, abs=2)


def test_column_statistics_cover_every_column(spark, data):
    def format_value(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return None if value is None else str(value)

    stats_by_column = {
        row[:2]: row for row in layers.column_statistics(spark, data).collect()
    }
    for table in ("gene_counts", "sample_sheet", "clinical"):
        rows = snapshots.read(data, table)
        for column in rows[0]:
            values = [row[column] for row in rows if row[column] is not None]
            stats = stats_by_column.pop((table, column))
            assert (stats.n_rows, stats.n_nulls) == (len(rows), len(rows) - len(values))
            assert stats.min_value == format_value(min(values, default=None))
            assert stats.max_value == format_value(max(values, default=None))
            assert stats.n_distinct == pytest.approx(len(set(values)), rel=0.1, abs=2)
    assert not stats_by_column


def test_stratified_sample_selects_ten_percent_of_each_project(spark, data):
    projects = brute_force.get_min_value_per_file(data, "project_id")
    ids = {row["id"] for row in snapshots.read(data, "gene_counts")}
    project_sizes = Counter(projects.get(sample_id) for sample_id in ids)
    rows = cohort.stratified_browser_sample(spark, data).collect()
    assert len({row.id for row in rows} & ids) == len(rows)
    n_sampled = Counter(row.project_id for row in rows)
    assert n_sampled == {
        project: math.ceil(size / 10) for project, size in project_sizes.items()
    }
    for row in rows:
        assert row.project_id == projects.get(row.id)
        assert row.n_population == project_sizes[row.project_id]
        assert row.weight == pytest.approx(row.n_population / n_sampled[row.project_id])


def test_stratified_sample_is_uniform_and_depends_only_on_seed(spark):
    ids = spark.range(4000).selectExpr("format_string('s%04d', id) AS id")
    projects = ids.selectExpr("id", "right(id, 1) AS project_id")

    def get_sampled_ids(df, seed):
        return {row.id for row in stratified_sample(df, projects, seed=seed).collect()}

    sampled_ids = get_sampled_ids(ids, 1)
    assert 160 < sum(sample_id < "s2000" for sample_id in sampled_ids) < 240
    assert (
        sampled_ids
        == get_sampled_ids(ids.union(ids).repartition(3), 1)
        != get_sampled_ids(ids, 2)
    )
