"""Clustering and classification queries on sample expression profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countscape.operators import clinical
from countscape.operators.matrix import CountMatrix
from countscape.operators.programs import ProgramSettings
from countscape.plans import models
from countscape.plans.lake import Lake
from countscape.sources.snapshot import Snapshot


def kmeans_samples(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group samples into 16 clusters by running k-means on their expression profiles."""
    matrix = CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    return models.cluster_samples(Lake.scratch(spark), matrix, seed=seed)


def expression_programs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit 10 additive gene expression programs and return their genes and per-sample usage."""
    matrix = CountMatrix.from_counts(Snapshot(spark, data_dir).gene_counts)
    return models.train_program_model(
        Lake.scratch(spark), matrix, ProgramSettings(seed=seed)
    )


def predict_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a project classifier on gene counts and predict the project of held-out samples."""
    snapshot = Snapshot(spark, data_dir)
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    projects = clinical.sample_projects(snapshot.sample_sheet)
    return models.train_project_classifier(Lake.scratch(spark), matrix, projects)


def predict_normal_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a normal vs. tumor classifier and score the held-out and unlabeled samples."""
    snapshot = Snapshot(spark, data_dir)
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    sample_types = clinical.sample_types(snapshot.sample_sheet)
    return models.train_normal_tissue_classifier(
        Lake.scratch(spark), matrix, sample_types
    )
