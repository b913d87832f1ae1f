"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last preserve the columns of ``docs``, regardless of their names. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality,
    sharding,
    tables,
)
from postlens.llm.queries import N_SHARDS
from postlens.session import work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their weak labels. Null and blank texts are dropped."""
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the smallest id (nulls first) in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null texts are kept; duplicate rows get the same result."""
    return decontamination.drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match cyclic source weights 1, 2, 3 (nulls last). Drop texts with no words."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot``. Every row, including duplicates, gets its own slot."""
    return sharding.with_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = tables.documents(spark, sf_dir)
    staging_dir = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
