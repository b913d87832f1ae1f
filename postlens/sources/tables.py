"""Readers for the four tables in a data directory. Each is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.sources import archive, corpus, feed


def path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post corpus."""
    return corpus.read_corpus(spark, path(data_dir, "posts"))


def archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the windowed post archive."""
    return archive.read_archive(spark, path(data_dir, "archived_posts"))


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all status deliveries as a batch DataFrame."""
    return feed.read_statuses(spark, path(data_dir, "statuses"))


def status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all status deliveries as a streaming DataFrame."""
    return feed.stream_statuses(spark, path(data_dir, "statuses"))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed as a batch DataFrame."""
    return feed.read_feed_lines(spark, path(data_dir, "feed_lines"))


def feed_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed as a streaming DataFrame."""
    return feed.stream_feed_lines(spark, path(data_dir, "feed_lines"))
