"""Test that salted joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from solvara.operators import skew
from solvara.operators.skew import many_to_many_join, salted_join, with_group_aggregates


@pytest.fixture
def wide(spark):
    """Return a session without AQE partition coalescing or automatic broadcast joins, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_salting_distributes_hot_key_across_partitions(wide):
    df = wide.range(3000).selectExpr(
        "id", "CASE WHEN id % 4 > 0 THEN 0 WHEN id % 8 = 0 THEN id END AS key"
    )
    lookup_df = wide.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(df, lookup_df, "key", spread_by="id")
    assert (
        set(joined_df.collect()) == set(df.join(lookup_df, "key", "left").collect())
        and get_largest_partition_fraction(joined_df) < 0.25
    )
    hot_key_df = with_group_aggregates(
        df, "key", "id", {"n": (F.count("*"), F.sum)}, having=F.col("n") > 1
    )
    assert (
        hot_key_df.groupBy("key", "n").count().collect() == [(0, 2251, 2251)]
        and get_largest_partition_fraction(hot_key_df) < 0.25
    )


def test_many_to_many_join_handles_skew_on_both_sides(wide, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 10)
    left_df = wide.range(200).selectExpr(
        "id AS a", "CASE WHEN id < 100 THEN 0 WHEN id < 130 THEN -1 ELSE id END AS key"
    )
    right_df = wide.range(180).selectExpr(
        "id AS b", "if(id < 90, 0, id DIV 2 * 2) AS key"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], spread_by=("a", "b"))
    assert (
        sorted(joined_df.collect()) == sorted(left_df.join(right_df, "key").collect())
        and get_largest_partition_fraction(joined_df) < 0.25
    )
