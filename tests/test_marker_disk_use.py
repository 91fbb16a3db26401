"""Test that a small community membership table is broadcast to avoid shuffling the profiles."""

from __future__ import annotations

from countscape.operators import gene_statistics
from countscape.queries import neighbors
from tests.disk_use import get_shuffle_write_bytes


def test_community_join_does_not_shuffle_profiles(
    spark, odd_data, many_tasks, monkeypatch
):
    monkeypatch.setattr(
        gene_statistics, "marker_genes", lambda matrix, profiles, group: profiles
    )
    profiles = neighbors.community_marker_genes(spark, odd_data)
    bytes_before = get_shuffle_write_bytes(spark)
    rows = profiles.collect()
    assert get_shuffle_write_bytes(spark) == bytes_before
    assert rows and all(row.features and row.community <= row.id for row in rows)
