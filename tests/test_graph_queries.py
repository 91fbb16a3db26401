"""Test neighbor graph queries that have no SQL equivalent against brute-force NumPy results."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest

from countscape.queries import neighbors
from tests import brute_force, snapshots
from tests.comparison import assert_rows_equal


def build_neighbor_lists(data_dir: str) -> dict[str, list[str]]:
    cohort = brute_force.cohort(data_dir)
    knn_indices = brute_force.find_nearest_neighbors(cohort.matrix)
    return {
        node: [cohort.ids[idx] for idx in row]
        for node, row in zip(cohort.ids, knn_indices)
    }


def build_undirected_edges(data_dir: str) -> set[tuple[str, str]]:
    adjacency = build_neighbor_lists(data_dir)
    return {
        tuple(sorted((src, dst)))
        for src, targets in adjacency.items()
        for dst in targets
    }


def test_approximate_neighbors_have_exact_distances_and_high_recall(spark, data):
    cohort = brute_force.cohort(data)
    index_by_id = {sample_id: idx for idx, sample_id in enumerate(cohort.ids)}
    distances = brute_force.compute_pairwise_distances(
        cohort.matrix, cohort.matrix
    ).round(4)
    kth_distances = np.take_along_axis(
        distances, brute_force.find_nearest_neighbors(cohort.matrix), axis=1
    )[:, -1]
    neighbors_by_id = defaultdict(list)
    for row in neighbors.knn_approximate(spark, data).orderBy("rank").collect():
        neighbors_by_id[row.id].append(row)
    assert sorted(neighbors_by_id) == cohort.ids

    hits = []
    for sample_id, rows in neighbors_by_id.items():
        assert [row.rank for row in rows] == list(range(1, min(16, len(cohort.ids))))
        assert len({row.neighbor_id for row in rows} - {sample_id}) == len(rows)
        assert rows == sorted(rows, key=lambda row: (row.distance, row.neighbor_id))
        expected = distances[
            index_by_id[sample_id], [index_by_id[row.neighbor_id] for row in rows]
        ]
        assert [row.distance for row in rows] == pytest.approx(expected, abs=1e-9)
        hits += list(expected <= kth_distances[index_by_id[sample_id]])
    assert np.mean(hits) >= 0.92


def test_tissue_label_propagation_matches_reference(spark, data):
    tissues_by_case = defaultdict(set)
    for row in snapshots.read(data, "clinical"):
        tissue = row["tissue_or_organ_of_origin"] or ""
        if row["case_id0"] and tissue.strip(" ").lower() not in (
            "",
            "--",
            "not reported",
        ):
            tissues_by_case[row["case_id0"]].add(tissue)
    tissues_by_file = defaultdict(set)
    for document in snapshots.read(data, "file_metadata"):
        for entity in filter(None, document["associated_entities"] or []):
            tissues_by_file[document["file_id"]] |= tissues_by_case[entity["case_id"]]

    adjacency = build_neighbor_lists(data)
    labels = {
        node: (min(tissues_by_file[node]), 0)
        for node in adjacency
        if tissues_by_file[node]
    }
    for step in count(1):
        votes = {
            node: Counter(
                labels[neighbor][0]
                for neighbor in adjacency[node]
                if neighbor in labels
            )
            for node in adjacency.keys() - labels.keys()
        }
        new_labels = {
            node: (max(sorted(counts), key=counts.get), step)
            for node, counts in votes.items()
            if counts
        }
        if not new_labels:
            break
        labels |= new_labels
    expected = [(node, *labels.get(node, (None, None))) for node in adjacency]
    assert_rows_equal(neighbors.spread_tissue_labels(spark, data), expected)


def test_communities_are_connected_and_labeled_by_min_id(spark, data):
    rows = neighbors.neighbor_communities(spark, data).collect()
    communities = {row.id: row.community for row in rows}
    assert sorted(row.id for row in rows) == brute_force.cohort(data).ids
    internal_edges = [
        (a, b)
        for a, b in build_undirected_edges(data)
        if communities[a] == communities[b]
    ]
    assert (
        brute_force.find_connected_components(communities, internal_edges)
        == communities
    )
    sizes = Counter(communities.values())
    projects = brute_force.get_min_value_per_file(data, "project_id")
    assert all(row[2:] == (sizes[row.community], projects.get(row.id)) for row in rows)


def test_community_modularity_meets_project_baseline(spark, medium_data):
    rows = neighbors.neighbor_communities(spark, medium_data).collect()
    edges = build_undirected_edges(medium_data)
    modularity = brute_force.compute_modularity(
        edges, {row.id: row.community for row in rows}
    )
    assert modularity >= brute_force.compute_modularity(
        edges, {row.id: row.project_id for row in rows}
    )


def test_community_markers_have_the_highest_welch_scores(spark, data):
    cohort = brute_force.cohort(data)
    members = neighbors.neighbor_communities(spark, data).orderBy("id").collect()
    communities = np.array([row.community for row in members])
    expected = []
    for community in np.unique(communities).tolist():
        groups = (
            cohort.matrix[communities == community],
            cohort.matrix[communities != community],
        )
        if min(map(len, groups)) < 2:
            continue
        mean_diffs = groups[0].mean(axis=0) - groups[1].mean(axis=0)
        std_errors = np.sqrt(
            sum(group.var(axis=0, ddof=1) / len(group) for group in groups)
        )
        gene_scores = [
            (gene, diff, diff / std_error)
            for gene, diff, std_error in zip(
                cohort.genes, mean_diffs.tolist(), std_errors.tolist()
            )
            if std_error >= 1e-9
        ]
        top_genes = sorted(gene_scores, key=lambda row: (-round(row[2], 6), row[0]))[
            :20
        ]
        expected += [
            (community, gene, rank, *stats)
            for rank, (gene, *stats) in enumerate(top_genes, 1)
        ]
    assert expected
    assert_rows_equal(neighbors.community_marker_genes(spark, data), expected)
