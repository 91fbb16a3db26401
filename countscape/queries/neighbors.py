"""Queries for k-nearest-neighbor (kNN) search and kNN graph analysis."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from countscape.operators import (
    clinical,
    gene_statistics,
    neighbor_graph,
    neighbor_labels,
)
from countscape.operators.communities import find_communities
from countscape.operators.components import connected_components, with_group_sizes
from countscape.operators.joins import join_lookup
from countscape.operators.matrix import CountMatrix
from countscape.operators.neighbors import approximate_neighbors, nearest_neighbors
from countscape.operators.space_index import SpaceIndex
from countscape.schemas import LABEL_COLUMNS
from countscape.session import checkpoint
from countscape.sources.snapshot import Snapshot


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's 15 nearest samples, exactly."""
    return nearest_neighbors(_build_profile_index(Snapshot(spark, data_dir)))


def knn_approximate(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Approximate each sample's 15 nearest neighbors, trading some recall for fewer comparisons."""
    points = CountMatrix.from_counts(
        Snapshot(spark, data_dir).gene_counts
    ).packed_points()
    neighbors = approximate_neighbors(SpaceIndex.build(points, seed, fine=True))
    return neighbors.select("id", "rank", "neighbor_id", "distance")


def knn_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's neighbors with membership weights scaled to its local density."""
    return neighbor_graph.membership_weights(knn_exact(spark, data_dir))


def fuzzy_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symmetric similarity graph used to compute the sample map."""
    return neighbor_graph.fuzzy_edges(knn_exact(spark, data_dir))


def neighbor_label_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sample's project with its neighbors' most common one to detect sample swaps."""
    snapshot = Snapshot(spark, data_dir)
    index = _build_profile_index(snapshot)
    projects = clinical.sample_projects(snapshot.sample_sheet)
    return neighbor_labels.check_projects(
        index.points.frame, nearest_neighbors(index), projects
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each label column by neighbor agreement among gold samples, to pick one for the map."""
    snapshot = Snapshot(spark, data_dir)
    labels = checkpoint(
        clinical.sample_labels(
            snapshot.clinical,
            snapshot.file_metadata,
            snapshot.sample_sheet,
            LABEL_COLUMNS,
        )
    )
    points = (
        CountMatrix.from_counts(snapshot.gene_counts)
        .join(labels, "left_semi")
        .packed_points()
    )
    neighbors = nearest_neighbors(SpaceIndex.build(points))
    return neighbor_labels.compute_label_agreement(
        neighbors, labels.join(points.frame, "id", "left_semi")
    )


def spread_tissue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing tissues of origin by label propagation over the kNN graph."""
    snapshot = Snapshot(spark, data_dir)
    index = _build_profile_index(snapshot)
    known_labels = clinical.sample_tissues(
        snapshot.clinical, snapshot.file_metadata
    ).toDF("id", "label")
    propagated = neighbor_labels.propagate_labels(
        index.points.frame, nearest_neighbors(index), known_labels
    )
    return propagated.toDF("id", "tissue", "round_no")


def neighbor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual kNN graph."""
    index = _build_profile_index(Snapshot(spark, data_dir))
    edges = neighbor_graph.plain_edges(nearest_neighbors(index), mutual_only=True)
    components = connected_components(index.points.frame.select("id"), edges)
    return with_group_sizes(components, "component")


def neighbor_communities(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Detect communities in the kNN graph and add each sample's project."""
    snapshot = Snapshot(spark, data_dir)
    communities = _detect_communities(_build_profile_index(snapshot, seed), seed)
    projects = clinical.sample_projects(snapshot.sample_sheet)
    return with_group_sizes(communities, "community").join(projects, "id", "left")


def community_marker_genes(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the top 20 marker genes of each community to help annotate it."""
    matrix = CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    index = SpaceIndex.build(matrix.packed_points(), seed)
    assigned_points = join_lookup(
        index.points.frame, _detect_communities(index, seed), "id"
    )
    profiles = replace(index.points, frame=assigned_points).unpacked().frame
    return gene_statistics.marker_genes(matrix, profiles, "community")


def _detect_communities(index: SpaceIndex, seed: int) -> DataFrame:
    return find_communities(
        index, neighbor_graph.plain_edges(nearest_neighbors(index)), seed
    )


def _build_profile_index(snapshot: Snapshot, seed: int = 0) -> SpaceIndex:
    return SpaceIndex.build(
        CountMatrix.from_counts(snapshot.gene_counts).packed_points(), seed
    )
