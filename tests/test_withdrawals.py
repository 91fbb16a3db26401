"""Tests that withdrawn cases are deleted from every layer, even across interrupted runs."""

from __future__ import annotations

import pytest

from countscape.plans import incremental, withdrawals
from countscape.plans.restore import BRONZE_SOURCES, restore_lake
from countscape.queries import layers, layers_sql
from countscape.sources.snapshot import Snapshot
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.test_deliveries import assert_gold_matches_full_rebuild


def test_withdrawal_report_matches_reference_sql(spark, medium_data):
    report = layers.withdraw_cases(spark, medium_data)
    assert_matches_sql(report, layers_sql.WITHDRAWN_ROWS, medium_data)


def test_withdrawal_resumes_after_interruption_and_is_idempotent(spark, odd_data, lake):
    restore_lake(Snapshot(spark, odd_data), *BRONZE_SOURCES, lake=lake)
    gold = incremental.refresh_silver_and_gold(lake)
    cases = spark.createDataFrame([("c4",), ("c4",), (None,)], "case_id string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(withdrawals, "KEYS", {("bronze", "metadata"): "file_id"})
        withdrawals.withdraw(lake, cases)

    withdrawals.withdraw(lake, cases)
    assert_rows_equal(
        lake.table("withdrawals", "files").read(), [("s00",), ("s04",), ("s20",)]
    )
    assert (
        spark.table("countscape.expression_bronze")
        .filter("id IN ('s00', 's20')")
        .isEmpty()
    )
    assert_gold_matches_full_rebuild(lake)

    assert withdrawals.withdraw(lake, cases).filter("n_before != n_after").isEmpty()
    assert gold.version().version == 1
