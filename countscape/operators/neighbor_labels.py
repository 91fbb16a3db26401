"""Nearest-neighbor validation and propagation of sample labels."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    mode,
    posexplode,
    size,
    try_divide,
    when,
    zip_with,
)

from countscape.functions.clinical_values import is_known
from countscape.operators.joins import join_lookup
from countscape.session import materialize


def predict_majority_label(neighbors: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each id's most frequent neighbor `label` and its vote count, `n_votes`.

    Ties go to the smallest label. Ids with no labeled neighbors are omitted.
    """
    majority_label = mode("label", deterministic=True).alias("label")
    n_votes = size(F.filter("votes", lambda label: label == col("label"))).alias(
        "n_votes"
    )
    neighbor_labels = labels.select(col("id").alias("neighbor_id"), "label")
    return (
        join_lookup(neighbors, neighbor_labels, "neighbor_id")
        .groupBy("id")
        .agg(majority_label, collect_list("label").alias("votes"))
        .select("id", "label", n_votes)
    )


def compute_label_agreement(neighbors: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute observed and chance agreement between neighbors for each label column.

    Each id uses its smallest known value. `n_pairs` counts the (id, neighbor) pairs where both are
    labeled, and `chance` is the expected agreement of two independently sampled labeled ids.
    `kappa` is 1 for perfect agreement and about 0 for labels unrelated to the neighbor graph.
    """
    columns = [name for name in labels.columns if name != "id"]
    known_values = [F.min(when(is_known(col(name)), col(name))) for name in columns]
    labels_by_id, _ = materialize(
        labels.groupBy("id").agg(array(*known_values).alias("own"))
    )
    matches = zip_with("own", "other", lambda left, right: left == right)
    pairs, _ = materialize(neighbors.select("id", "neighbor_id"))
    observed = (
        join_lookup(pairs, labels_by_id.toDF("neighbor_id", "other"), "neighbor_id")
        .join(labels_by_id, "id")
        .select(posexplode(matches).alias("column", "same"))
        .groupBy("column")
        .agg(
            F.count("same").alias("n_pairs"),
            avg(col("same").cast("int")).alias("agreement"),
        )
    )
    n_ids, chance = col("count"), col("chance")
    expected = (
        labels_by_id.select(posexplode("own").alias("column", "value"))
        .dropna()
        .groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(
            F.count("*").alias("n_values"),
            (F.sum(n_ids**2) / F.sum(n_ids) ** 2).alias("chance"),
        )
    )
    return expected.join(observed, "column", "left").select(
        lit(columns)[col("column")].alias("column_name"),
        "n_values",
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        "agreement",
        chance,
        try_divide(col("agreement") - chance, 1 - chance).alias("kappa"),
    )


def check_projects(
    ids: DataFrame, neighbors: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compare each id's project with its neighbors' majority vote to detect sample swaps."""
    projects, _ = materialize(projects)
    pairs, _ = materialize(neighbors.select("id", "neighbor_id"))
    votes = predict_majority_label(
        pairs, projects.withColumnRenamed("project_id", "label")
    )
    return (
        ids.join(projects, "id", "left")
        .join(votes, "id", "left")
        .select(
            "id",
            "project_id",
            col("label").alias("voted_project"),
            coalesce("n_votes", lit(0)).alias("n_votes"),
            (col("project_id") == col("label")).alias("agrees"),
        )
    )


def propagate_labels(
    ids: DataFrame, neighbors: DataFrame, seed_labels: DataFrame
) -> DataFrame:
    """Iteratively propagate labels by neighbor majority vote until no new ids are labeled.

    Returns id, label and the `step` that assigned it (0 for `seed_labels`). Label and step are null
    for unreachable ids. Each step joins only the previous step's labels (the frontier), because
    any id with a neighbor labeled before that already has a label.
    """
    frontier, n_new = materialize(
        seed_labels.select("id", "label", lit(0).alias("step"))
    )
    unlabeled_pairs, _ = materialize(
        neighbors.select("id", "neighbor_id").join(frontier, "id", "left_anti")
    )
    labeled = [frontier]
    for step in count(1):
        if n_new == 0:
            break
        votes = predict_majority_label(unlabeled_pairs, frontier).select(
            "id", "label", lit(step).alias("step")
        )
        frontier, n_new = materialize(
            votes.join(reduce(DataFrame.union, labeled), "id", "left_anti")
        )
        labeled.append(frontier)
    return ids.select("id").join(reduce(DataFrame.union, labeled), "id", "left")
