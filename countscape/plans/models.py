"""Train models on sample expression profiles and persist each with its expected gene order."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, size, when

from countscape.functions.vectors import to_list_array
from countscape.operators.classifier import (
    Classifier,
    ClassifierSettings,
    area_under_roc,
    is_held_out,
)
from countscape.operators.kmeans import fit_kmeans
from countscape.operators.matrix import CountMatrix
from countscape.operators.normalization import compute_log_cpm
from countscape.operators.points import Points
from countscape.operators.programs import ProgramSettings, fit_programs
from countscape.plans.lake import Lake
from countscape.plans.runs import record_runs
from countscape.session import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_dataframe,
)


def cluster_samples(
    lake: Lake, matrix: CountMatrix, k: int = 16, seed: int = 0
) -> DataFrame:
    """Save k-means centroids to models/kmeans; return each profile's cluster and distance to it."""
    clustering = fit_kmeans(matrix.points(), k, seed)
    centroids = create_local_dataframe(
        lake.spark,
        "cluster_no bigint, mean array<double>",
        np.arange(len(clustering.means)),
        to_list_array(clustering.means),
    )
    clusters, inertia = checkpoint_with_metrics(
        clustering.members.groupBy("cluster_no", "cluster").agg(
            count("*").alias("n_members"), F.sum(col("distance") ** 2).alias("inertia")
        ),
        F.sum("inertia"),
    )
    _publish_model(
        lake,
        "kmeans",
        clusters.join(centroids, "cluster_no").drop("cluster_no"),
        matrix,
    )
    record_runs(lake, "kmeans", {"k": k, "seed": seed, "inertia": inertia})
    return clustering.members.drop("cluster_no")


def train_program_model(
    lake: Lake, matrix: CountMatrix, settings: ProgramSettings = ProgramSettings()
) -> DataFrame:
    """Fit models/programs on log-CPM values and return the `weights` of each sample and gene.

    Samples and genes with zero reads have no expression to model and are omitted.
    """
    log_cpm = Points.of(compute_log_cpm(matrix))
    programs = fit_programs(log_cpm, settings)
    detected_indices = np.flatnonzero(log_cpm.total(lambda rows: rows.sum(axis=0)))
    gene_weights = create_local_dataframe(
        lake.spark,
        "position int, name string, weights array<double>",
        detected_indices,
        [matrix.genes[position] for position in detected_indices],
        to_list_array(programs.genes.T[detected_indices]),
    )
    _publish_model(lake, "programs", gene_weights.coalesce(1), matrix)
    record_runs(
        lake, "programs", {**asdict(settings), "squared_error": programs.squared_error}
    )
    sample_weights = log_cpm.frame.select(
        lit("sample"), "id", programs.sample_weights(lake.spark)
    )
    return gene_weights.select(lit("gene").alias("kind"), "name", "weights").union(
        sample_weights
    )


def train_project_classifier(
    lake: Lake,
    matrix: CountMatrix,
    projects: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Fit models/project and predict the project of each held-out or unlabeled profile."""
    labels = projects.select("id", col("project_id").alias("label"))
    raw_predictions = _train_and_predict(
        lake, "project", matrix, labels, col("label").isNotNull(), settings
    )
    predictions, accuracy = checkpoint_with_metrics(
        raw_predictions.select("id", "label", "predicted"),
        avg((col("label") == col("predicted")).cast("double")),
    )
    record_runs(lake, "project", {**asdict(settings), "held_out_accuracy": accuracy})
    return predictions.toDF("id", "project_id", "predicted_project")


def train_normal_tissue_classifier(
    lake: Lake,
    matrix: CountMatrix,
    sample_types: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Fit models/normal-tissue on tumor/normal labels and predict `p_normal` for unseen samples."""
    labels = sample_types.select("id", col("sample_type").alias("label"))
    has_valid_label = col("label").isin("tumor", "normal")
    score = when(size("chances") == 2, col("chances")["normal"])
    predictions = _train_and_predict(
        lake, "normal-tissue", matrix, labels, has_valid_label, settings
    )
    scored = checkpoint(predictions.select("id", "label", score.alias("score")))
    labeled = scored.filter(has_valid_label).withColumn(
        "is_positive", col("label") == "normal"
    )
    record_runs(
        lake,
        "normal-tissue",
        {**asdict(settings), "held_out_auc": area_under_roc(labeled)},
    )
    return scored.toDF("id", "sample_type", "p_normal")


def apply_classifier(lake: Lake, name: str, counts: DataFrame) -> DataFrame:
    """Apply a saved classifier; return the id, `predicted` class and probabilities (`chances`)."""
    model_table = lake.table("models", name)
    gene_rows = lake.table("models", f"{name}-genes").read(
        model_table.version().inputs["genes"]
    )
    genes = gene_rows.toArrow().sort_by("position")["gene_id"].to_pylist()
    profiles = CountMatrix.from_counts(counts, genes).profiles()
    return Classifier.from_table(model_table.read(), len(genes)).predict(profiles)


def _train_and_predict(
    lake: Lake,
    name: str,
    matrix: CountMatrix,
    labels: DataFrame,
    has_valid_label: Column,
    settings: ClassifierSettings,
) -> DataFrame:
    """Fit and save a classifier; return predictions for profiles outside the training set."""
    is_training = coalesce(has_valid_label & ~is_held_out(col("id")), lit(False))
    profiles = checkpoint(matrix.join(labels, "left").profiles())
    classifier = Classifier.fit(
        profiles.filter(is_training), len(matrix.genes), settings
    )
    _publish_model(lake, name, classifier.to_table(lake.spark).coalesce(1), matrix)
    return classifier.predict(profiles.filter(~is_training))


def _publish_model(
    lake: Lake, name: str, model: DataFrame, matrix: CountMatrix
) -> None:
    gene_table = lake.publish(
        "models", f"{name}-genes", matrix.gene_table().coalesce(1)
    )
    lake.publish("models", name, model, inputs={"genes": gene_table.version().version})
