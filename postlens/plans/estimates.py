"""Approximate distinct counts and percentiles computed from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import sketches
from postlens.sources import tables


def approx_users_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per cell for geohash lengths 1 to 6."""
    return sketches.users_per_cell(tables.posts(spark, data_dir), 6)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per UTC hour and cumulatively."""
    return sketches.vocabulary_size(tables.posts(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of status arrival latency per UTC hour."""
    return sketches.arrival_delay_quantiles(tables.statuses(spark, data_dir))


def approx_density_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of posts per cell for geohash lengths 3 to 7."""
    return sketches.density_breaks(tables.posts(spark, data_dir), range(3, 8))
