"""Readers for the tables in a corpus directory. Each table is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.tables import path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``(doc_id, text, source, ...)``."""
    return spark.read.parquet(path(data_dir, "documents"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items, which must be excluded from training data: ``(item_id, text)``."""
    return spark.read.parquet(path(data_dir, "benchmark"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels for a subset of the documents: ``(doc_id, quality, toxic)``."""
    return spark.read.parquet(path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``(vec_id, embedding)``."""
    return spark.read.parquet(path(data_dir, "embeddings"))
