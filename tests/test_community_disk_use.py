"""Tests that community detection never shuffles profiles and shuffles edge IDs at most once."""

from __future__ import annotations

from pyspark.sql.functions import col, explode, sequence

from countscape.operators.communities import find_communities
from countscape.operators.space_index import SpaceIndex
from tests.disk_use import get_shuffle_write_bytes, make_random_points

N_POINTS, N_MEMBERS = 600, 60


def test_integer_node_ids_limit_community_detection_shuffle_size(spark, many_tasks):
    index = SpaceIndex.build(make_random_points(spark, N_POINTS, 1000))
    first_member_id = col("id") - col("id") % N_MEMBERS
    pairs = spark.range(N_POINTS).withColumn(
        "other", explode(sequence(first_member_id, "id"))
    )
    edges = pairs.filter("other < id").selectExpr(
        "md5(string(id)) id_a", "md5(string(other)) id_b", "1d strength"
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    community_by_id = dict(find_communities(index, edges).collect())
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < 80 * N_POINTS * N_MEMBERS
    )
    assert len(set(community_by_id.values())) == N_POINTS // N_MEMBERS
    assert all(
        community_by_id[a] == community_by_id[b] <= min(a, b)
        for a, b, _ in edges.collect()
    )
