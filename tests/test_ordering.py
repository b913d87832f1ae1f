"""Tests for operators that replace unpartitioned windows and windows over skewed keys."""

from __future__ import annotations

from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from postlens.operators import ordering, totals
from tests.tools import assert_rows_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("n_rows", [0, 1, 3, 1_000])
def test_running_totals_continue_across_partitions(spark, n_rows):
    df = spark.range(n_rows).withColumn("c", F.col("id") % 7)
    result = ordering.with_running_totals(
        df,
        [F.desc("c"), "id"],
        rank=ordering.RunningAggregate(F.lit(1)),
        so_far=ordering.RunningAggregate(F.col("c")),
    )
    ids = sorted(range(n_rows), key=lambda row_id: (-(row_id % 7), row_id))
    expected = zip(
        ids, range(1, n_rows + 1), accumulate(row_id % 7 for row_id in ids), strict=True
    )
    assert_rows_equal(result.select("id", "rank", "so_far"), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 9, 1_000])
def test_consecutive_pairs_returns_each_pair_once(spark, n_rows):
    pairs = ordering.consecutive_pairs(
        spark.range(n_rows), F.col("current.id") % 5 != 0
    )
    expected = [pair for pair in pairwise(range(n_rows)) if pair[1] % 5]
    assert_rows_equal(pairs.selectExpr("previous.id AS a", "current.id AS b"), expected)


def test_hot_key_is_split_across_range_slices(spark):
    df = spark.range(24_000).withColumn(
        "user_id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    sizes = (
        ordering.with_range_slice(df, ["user_id", "id"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 24_000 / 4


def test_top_k_breaks_ties_by_secondary_sort_keys(spark):
    df = spark.range(100).withColumn("c", F.col("id") % 10)
    assert_rows_equal(
        ordering.top_k(df, [F.desc("c"), "id"], 2), [(1, 9, 9), (2, 19, 9)]
    )


def test_group_totals_keep_hot_key_spread_across_partitions(spark):
    df = spark.range(8_000).withColumn(
        "group", F.greatest(F.col("id") - 7_989, F.lit(0))
    )
    result = totals.with_group_totals(
        df, "group", "id", size=(F.sum, F.lit(1)), last=(F.max, "id")
    )
    expected = [
        (0, 7_990, 7_989),
        *((group, 1, 7_989 + group) for group in range(1, 11)),
    ]
    assert result.count() == 8_000
    assert_rows_equal(result.drop("id").distinct(), expected)
    assert (
        result.filter("group = 0").select(F.spark_partition_id()).distinct().count() > 3
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3, 1_000])
def test_ranks_continue_across_partitions(spark, n_rows):
    ranked = ordering.with_rank(spark.range(n_rows), [F.desc("id")])
    assert_rows_equal(ranked, [(row_id, n_rows - row_id) for row_id in range(n_rows)])
