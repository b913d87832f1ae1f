"""Helpers for Parquet tables partitioned by a single column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.session import get_shuffle_partitions
from postlens.sources.files import FileSystemClient

# Sorted input yields about (table partitions + tasks) files. A shuffle pays off above this multiple of that count.
_FILE_COUNT_TOLERANCE = 2


def _is_clustered_by_partition(df: DataFrame, partition_column: str) -> bool:
    """Return whether writing without a shuffle would use all cores and yield few files, as with time-ordered input."""
    n_tasks = df.rdd.getNumPartitions()
    if n_tasks < df.sparkSession.sparkContext.defaultParallelism:
        return False
    output_files = df.select(partition_column, F.spark_partition_id()).distinct()
    n_files, n_partitions = output_files.agg(
        F.count("*"), F.count_distinct(partition_column)
    ).first()
    return n_files <= _FILE_COUNT_TOLERANCE * (n_partitions + n_tasks)


def cluster_by_partition(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows for a partitioned write, avoiding both small files and task skew.

    Range partitioning on (partition value, input partition id) keeps a small table partition in one task and
    splits a large one in proportion to its row count, even if all its rows are duplicates. The shuffle is
    skipped if the input is already sufficiently clustered.
    """
    if _is_clustered_by_partition(df, partition_column):
        return df
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), partition_column, "_origin"
    ).drop("_origin")


def overwrite_partitions(df: DataFrame, table_path: str, partition_column: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others untouched."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        table_path, "overwrite", partition_column
    )


def get_partition_values(df: DataFrame, partition_column: str) -> list[int]:
    """Return the distinct values of the partition column."""
    return [value for (value,) in df.select(partition_column).distinct().collect()]


def read_folders(
    spark: SparkSession,
    table_path: str,
    partition_column: str,
    values: Iterable[int],
    schema: StructType,
) -> DataFrame:
    """Read the given partitions without listing the rest of the table. Missing partitions are skipped."""
    paths = list(
        filter(
            FileSystemClient(spark).exists,
            (f"{table_path}/{partition_column}={value}" for value in values),
        )
    )
    if not paths:
        return (
            spark.range(0)
            .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*paths)
        .select(*schema.names)
    )


def input_folder_name() -> Column:
    """Return the name of the directory containing each row's input file."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
