"""Helpers for measuring the disk usage of jobs in a local Spark session."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import numpy as np

from countscape.functions.vectors import to_list_array
from countscape.operators.points import Points
from countscape.session import create_local_dataframe


def make_random_points(spark, n_points: int, n_features: int) -> Points:
    """Generate incompressible random points with IDs of realistic length."""
    vectors = to_list_array(
        np.random.default_rng(0).normal(size=(n_points, n_features))
    )
    df = create_local_dataframe(
        spark, "id bigint, features array<double>", np.arange(n_points), vectors
    )
    return Points.of(df.selectExpr("md5(string(id)) id", "features"))


def get_shuffle_write_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def list_shuffle_files(spark) -> set[str]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    filenames = (
        name
        for local_dir in local_dirs
        for _, _, names in os.walk(local_dir)
        for name in names
    )
    return {
        name
        for name in filenames
        if name.startswith("shuffle_") and name.endswith(".data")
    }
