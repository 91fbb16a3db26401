"""Test clustering against NumPy k-means++, and classifiers against baselines on held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from countscape.queries import models
from tests import brute_force
from tests.brute_force import compute_roc_auc, compute_pairwise_distances


def trains(sample_id: str) -> bool:
    return not sample_id.endswith(("0", "1", "2", "3"))


def check_clusters(rows, cohort) -> np.ndarray:
    """Validate cluster IDs and distances, and return the sample-to-centroid distance matrix."""
    assert [row.id for row in rows] == cohort.ids
    cluster_ids, labels = np.unique([row.cluster for row in rows], return_inverse=True)
    assert cluster_ids.tolist() == [
        cohort.ids[np.argmax(labels == idx)] for idx in range(len(cluster_ids))
    ]
    centroids = np.array(
        [cohort.matrix[labels == idx].mean(axis=0) for idx in range(len(cluster_ids))]
    )
    distances = compute_pairwise_distances(cohort.matrix, centroids)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-6)
    assert len(cluster_ids) == min(16, len(np.unique(cohort.matrix.round(9), axis=0)))
    return distances


def test_kmeans_cluster_ids_and_distances_match_assignments(spark, data):
    rows = models.kmeans_samples(spark, data).orderBy("id").collect()
    check_clusters(rows, brute_force.cohort(data))


def test_kmeans_converges_with_low_inertia_and_is_deterministic(spark, medium_data):
    cohort = brute_force.cohort(medium_data)
    rows = models.kmeans_samples(spark, medium_data).orderBy("id").collect()
    assigned_distances = np.array([row.distance for row in rows])
    assert (
        np.mean(assigned_distances <= check_clusters(rows, cohort).min(axis=1) + 1e-6)
        >= 0.98
    )
    baseline_inertia = np.median(
        [
            brute_force.compute_kmeans_inertia(cohort.matrix, 16, seed)
            for seed in range(5)
        ]
    )
    assert assigned_distances @ assigned_distances <= 1.1 * baseline_inertia
    rerun_rows = models.kmeans_samples(spark, medium_data).orderBy("id").collect()
    assert [row.cluster for row in rerun_rows] == [row.cluster for row in rows]


def test_project_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, medium_data
):
    cohort = brute_force.cohort(medium_data)
    projects = brute_force.get_min_value_per_file(medium_data, "project_id")
    train_set = cohort.subset(filter(trains, projects))
    test_set = cohort.subset(set(cohort.ids) - set(train_set.ids))
    rows = models.predict_project(spark, medium_data).orderBy("id").collect()
    assert [row[:2] for row in rows] == [
        (sample_id, projects.get(sample_id)) for sample_id in test_set.ids
    ]

    labels = np.array([projects[sample_id] for sample_id in train_set.ids])
    classes = np.unique(labels)
    assert {row.predicted_project for row in rows} <= set(classes)
    centroids = np.array(
        [train_set.matrix[labels == label].mean(axis=0) for label in classes]
    )
    baseline_preds = classes[
        compute_pairwise_distances(test_set.matrix, centroids).argmin(axis=1)
    ]
    labeled = [
        (row, pred)
        for row, pred in zip(rows, baseline_preds)
        if row.project_id is not None
    ]
    n_errors = sum(row.predicted_project != row.project_id for row, _ in labeled)
    assert (
        n_errors
        <= sum(pred != row.project_id for row, pred in labeled) + 4 + len(labeled) / 100
    )


def test_normal_tissue_auc_is_comparable_to_mean_difference_baseline(
    spark, medium_data
):
    cohort = brute_force.cohort(medium_data)
    types = brute_force.get_min_value_per_file(
        medium_data, "sample_type", lambda text: text.strip(" ").lower()
    )
    normal, tumor = (
        cohort.subset(
            sample_id
            for sample_id in filter(trains, types)
            if types[sample_id] == label
        )
        for label in ("normal", "tumor")
    )
    test_set = cohort.subset(set(cohort.ids) - set(normal.ids) - set(tumor.ids))
    rows = models.predict_normal_tissue(spark, medium_data).orderBy("id").collect()
    assert [row[:2] for row in rows] == [
        (sample_id, types.get(sample_id)) for sample_id in test_set.ids
    ]

    scores = np.array([row.p_normal for row in rows])
    assert ((0 <= scores) & (scores <= 1)).all()
    is_labeled = np.array([row.sample_type in ("normal", "tumor") for row in rows])
    is_normal = np.array([row.sample_type == "normal" for row in rows])[is_labeled]
    baseline_scores = test_set.matrix @ (
        normal.matrix.mean(axis=0) - tumor.matrix.mean(axis=0)
    )
    baseline_auc = compute_roc_auc(baseline_scores[is_labeled], is_normal)
    assert compute_roc_auc(scores[is_labeled], is_normal) >= baseline_auc - 0.02
