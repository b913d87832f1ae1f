"""Tests for salted lookups and for prefilters that reduce a large table before a join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.operators.lookups import (
    lookup,
    prefilter_by_id_range,
    apply_bloom_filter,
    prefilter_by_key_hash,
)
from tests.tools import make_df


def make_id_df(spark, *row_ids: int):
    return make_df(spark, ({"id": row_id} for row_id in row_ids), "id bigint")


def ids(df) -> set[int]:
    return {row.id for row in df.collect()}


def test_id_range_prefilter_stays_selective_with_outlier(spark):
    retained_ids = ids(
        prefilter_by_id_range(
            spark.range(10_000), make_id_df(spark, 3, 9_000, 9_001), filter_bits=8
        )
    )
    assert retained_ids >= {3, 9_000, 9_001}
    assert len(retained_ids) <= 2 * 64


@pytest.mark.parametrize("wanted", [(), (-5,), (-(2**63), -1, 0, 2**63 - 1)])
def test_id_range_prefilter_has_no_false_negatives(spark, wanted):
    large_df = make_id_df(spark, -(2**63), -(2**62), -5, -1, 0, 2**62, 2**63 - 1)
    retained_ids = ids(prefilter_by_id_range(large_df, make_id_df(spark, *wanted)))
    assert retained_ids >= set(wanted)
    assert not retained_ids & {-(2**62), 2**62}


def test_key_hash_prefilter_is_skipped_above_broadcast_limit(spark):
    large_df = spark.range(100)
    assert ids(
        prefilter_by_key_hash(large_df, spark.range(4), "id", filter_bits=2)
    ) == {0, 1, 2, 3}
    assert (
        prefilter_by_key_hash(large_df, spark.range(5), "id", filter_bits=2) is large_df
    )


def test_bloom_filter_retains_all_matches_with_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(100_000), spark.range(0, 100_000, 50), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 100_000, 50)) and len(retained_ids) < 2_010


def test_salted_lookup_distributes_hot_key_across_partitions(spark, like_a_cluster):
    skewed_df = spark.range(9_000).withColumn(
        "k", F.when(F.col("id") < 8_000, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS k", "id + 1 AS value")
    joined = (
        lookup(skewed_df, lookup_df, "k", salt="id", how="left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(joined) == 9_000 and all(
        row.value == (None if row.k % 2 else row.k + 1) for row in joined
    )
    assert len({row.task for row in joined if row.k == 0}) >= 4
