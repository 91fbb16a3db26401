"""A linear classifier for sample profiles, trained with Spark ML logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    exp,
    get,
    lit,
    map_from_arrays,
    substring,
    transform,
    try_divide,
    when,
)

from countscape.functions.vectors import to_list_array, to_matrix
from countscape.operators.ordering import with_position
from countscape.operators.points import affine_map
from countscape.session import create_local_dataframe


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. `max_classes` bounds the size of the genes x classes weight matrix.

    A label with more classes is rejected, never truncated; increase the limit if they are valid.
    """

    ridge: float = 0.02
    max_iterations: int = 30
    max_classes: int = 1000


@dataclass(frozen=True)
class Classifier:
    """A fitted linear model. `weights` has one row per gene and one column per class."""

    classes: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_features: int,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> Classifier:
        """Train on rows with a `features` array of length `n_features` and a string `label`."""
        label_rows = (
            train_df.select("label")
            .distinct()
            .orderBy("label")
            .take(settings.max_classes + 1)
        )
        classes = [row.label for row in label_rows]
        if len(classes) > settings.max_classes:
            raise ValueError(
                f"the label has more values than max_classes, {settings.max_classes}"
            )
        if len(classes) < 2:
            return cls(
                classes, np.zeros((n_features, len(classes))), np.zeros(len(classes))
            )
        indexed_df = train_df.select(
            array_to_vector("features").alias("features"),
            (array_position(lit(classes), col("label")) - 1).alias("label"),
        )
        model = LogisticRegression(
            family="multinomial",
            regParam=settings.ridge,
            maxIter=settings.max_iterations,
            tol=1e-4,
        ).fit(indexed_df)
        return cls(
            classes,
            model.coefficientMatrix.toArray().T,
            model.interceptVector.toArray(),
        )

    @classmethod
    def from_table(cls, table: DataFrame, n_features: int) -> Classifier:
        rows = table.orderBy("label").toArrow()
        weights = (
            to_matrix(rows["weights"]).T if len(rows) else np.zeros((n_features, 0))
        )
        return cls(rows["label"].to_pylist(), weights, rows["intercept"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class, with its weights in gene order."""
        schema = "label string, intercept double, weights array<double>"
        return create_local_dataframe(
            spark, schema, self.classes, self.intercepts, to_list_array(self.weights.T)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `features` with the `predicted` class and `chances`, a class probability map.

        Both are null if the classifier has no classes.
        """
        classes = lit(self.classes).cast("array<string>")
        max_score = array_max("scores")
        total_odds = aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
        probabilities = transform("odds", lambda odds: odds / col("total"))
        probability_map = map_from_arrays(classes, probabilities)
        best_index = array_position("scores", max_score).cast("int") - 1
        return (
            df.withColumn(
                "scores", affine_map(df.sparkSession, self.weights, self.intercepts)
            )
            .withColumn("predicted", get(classes, best_index))
            .withColumn(
                "odds", transform("scores", lambda score: exp(score - max_score))
            )
            .withColumn("total", total_odds)
            .withColumn("chances", when(col("predicted").isNotNull(), probability_map))
            .drop("features", "scores", "odds", "total")
        )


def is_held_out(sample_id: Column) -> Column:
    """Flag a deterministic 25% test split: the random ids that end in 0 to 3."""
    return substring(sample_id, -1, 1).isin("0", "1", "2", "3")


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that an `is_positive` row has a higher `score` than others.

    Ties count as half. Returns None unless both positive and negative rows are present.
    """
    score_groups = (
        with_position(
            scored.select("id", "score", "is_positive").dropna(), ["score", "id"]
        )
        .groupBy("score")
        .agg(
            avg("position").alias("position"),
            count_if("is_positive").alias("n_positive"),
            count_if(~col("is_positive")).alias("n_negative"),
        )
    )
    n_positive = F.sum("n_positive").cast("double")
    u_statistic = (
        F.sum(col("position") * col("n_positive")) - n_positive * (n_positive - 1) / 2
    )
    return score_groups.agg(
        try_divide(u_statistic, n_positive * F.sum("n_negative"))
    ).first()[0]
