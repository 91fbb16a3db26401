from __future__ import annotations

import os

import pytest

from countscape.plans.lake import Lake
from countscape.session import build_session
from tests import snapshots


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[*,2]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    """Simulate a large-cohort plan: no automatic broadcast joins, and more tasks than data parts."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture(scope="session")
def small_data():
    """A snapshot of about 25 samples."""
    return _get_snapshot_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """A snapshot of about 240 samples, enough to measure the quality of a fit."""
    return _get_snapshot_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return snapshots.write(
        tmp_path_factory.mktemp("odd"), **snapshots.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return snapshots.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def _get_snapshot_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
