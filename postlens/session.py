"""Spark session helpers and shared storage for intermediate job results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The deployment sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    A local session without that setting falls back to a temporary directory. On a cluster the setting
    is required, because a node-local directory would be lost if the node failed.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="postlens-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage without creating it."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def freeze(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so executor loss cannot trigger recomputation or change the result."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``rows`` partitioned and sorted by ``key``, so joins on it avoid shuffling or sorting them again."""
    # Disable AQE: a checkpoint preserves partitioning and ordering only if they are fixed before execution.
    with setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return freeze(rows.repartition(key).sortWithinPartitions(key))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. An already persisted DataFrame stays persisted."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def bulk_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core, avoiding a task for every small directory."""
    cores = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
