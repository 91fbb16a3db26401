"""Tests that embeddings and models are persisted with everything downstream jobs need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countscape.operators import clinical
from countscape.operators.classifier import area_under_roc
from countscape.operators.matrix import CountMatrix
from countscape.plans import models
from countscape.sources.snapshot import Snapshot


@pytest.fixture
def snapshot(spark, odd_data):
    return Snapshot(spark, odd_data)


@pytest.fixture
def matrix(snapshot):
    return CountMatrix.from_counts(snapshot.gene_counts)


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [("a", 0.1, False), ("b", 0.5, False), ("c", 0.5, True), ("d", 0.9, True)]
    scored = spark.createDataFrame(rows, "id string, score double, is_positive boolean")
    assert area_under_roc(scored) == 3.5 / 4
    assert area_under_roc(scored.filter("is_positive")) is None
