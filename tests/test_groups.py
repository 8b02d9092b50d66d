"""Test that skew-aware group operators match window functions and distribute a hot key across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, zeroifnull

from paperloom.operators.groups import (
    SLICE,
    find_hot_keys,
    salted_join,
    with_preceding_aggregates,
    slice_groups,
    top_per_group,
    with_group_stats,
)
from tests.support import get_physical_plan, rows

N_ROWS = 3000

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    return spark.range(N_ROWS).selectExpr(
        "if(id % 3 > 0, 50, id % 100) AS key", "id", "nullif(id % 7, 0) AS value"
    )


def test_preceding_aggregates_match_unbounded_preceding_window(skewed):
    sliced = slice_groups(skewed, ["key"], ["id"])
    assert max(n for _, n in sliced.groupBy(SLICE).count().collect()) < N_ROWS / 4
    result = with_preceding_aggregates(
        sliced,
        ["key"],
        ["id"],
        sums={"total": col("value")},
        maxima={"previous": col("id")},
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "id", zeroifnull(F.sum("value").over(window)), F.max("id").over(window)
    )
    assert rows(result.select("id", "total", "previous")) == rows(expected)


def test_group_stats_match_window_and_distribute_hot_key(skewed):
    result = with_group_stats(skewed, ["key"], {"total": F.sum("value")}, ["id"])
    assert rows(result.select("id", "total")) == rows(
        skewed.select("id", F.sum("value").over(Window.partitionBy("key")))
    )
    assert (
        result.filter("key = 50").select(spark_partition_id()).distinct().count() >= 4
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top = top_per_group(skewed, ["key"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top).rpartition("Exchange")[2]
    assert rows(top.filter("key = 50").select("rank_no", "id")) == [
        (1, 2999),
        (2, 2998),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, skewed, small_hubs, how
):
    lookup = spark.range(120).selectExpr("id % 60 AS key", "id AS found")
    hot_keys = find_hot_keys(skewed.groupBy("key").count(), ["key"])
    result = salted_join(skewed, lookup, ["key"], hot_keys, ["id"], how)
    assert len(hot_keys) == 1 and rows(result) == rows(skewed.join(lookup, "key", how))
    assert (
        len(
            {
                partition
                for key, partition in rows(result.select("key", spark_partition_id()))
                if key == 50
            }
        )
        >= 4
    )
