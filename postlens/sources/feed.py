"""File-based batch and streaming sources for the live feed: raw lines or parsed statuses.

The streaming jobs accept any streaming DataFrame with these columns, so these sources can be replaced
with a message queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.sources.files import FileSystemClient

# Limit micro-batch size when processing a backlog, so that retries are cheap and each batch fits in cache.
BATCH_BYTES_PER_CORE = 2**29

# By default Spark ignores files a week older than the newest one, which would skip replayed or restored files.
_MAX_FILE_AGE = "3650000d"


def _read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    if FileSystemClient(spark).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch).load(path)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    ).load(path)


def read_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Read statuses from Parquet as a batch DataFrame."""
    return spark.read.schema(schemas.STATUS).parquet(path)


def stream_statuses(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream statuses from Parquet. ``files_per_batch`` overrides the default micro-batch size."""
    return _read_file_stream(spark, path, "parquet", schemas.STATUS, files_per_batch)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered feed lines from Parquet as a batch DataFrame."""
    return spark.read.schema(schemas.FEED_LINE).parquet(path)


def stream_feed_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream numbered feed lines from Parquet."""
    return _read_file_stream(spark, path, "parquet", schemas.FEED_LINE, files_per_batch)


def stream_text_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed lines from plain text files. Each row has a ``source_file`` and a null ``line_id``."""
    return _read_file_stream(
        spark, path, "text", "value string", files_per_batch
    ).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("source_file"),
    )
