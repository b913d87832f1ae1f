"""Read and write the corpus, a single Parquet table of all posts used by the map, word and training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.sources.files import FileSystemClient

MAX_FILES = 100

# The legacy schema uses these names for user_id and has_media, and has no ts column.
LEGACY_COLUMNS = "user bigint, hasMedia boolean"


def normalise_legacy_columns(raw_posts: DataFrame) -> DataFrame:
    """Coalesce ``LEGACY_COLUMNS`` into the current columns. Each file populates only one of the two sets."""
    merged_columns = {
        "user_id": F.coalesce("user_id", "user"),
        "has_media": F.coalesce("has_media", "hasMedia"),
    }
    return raw_posts.withColumns(merged_columns).drop("user", "hasMedia")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from a Parquet file or directory, supporting both the current and legacy schemas."""
    return normalise_legacy_columns(
        spark.read.schema(f"{schemas.POST}, {LEGACY_COLUMNS}").parquet(path)
    )


def overwrite_corpus(
    posts: DataFrame, path: str, max_files: int | None = MAX_FILES
) -> None:
    """Overwrite the corpus with ``posts``, keeping any existing data intact until the write completes.

    There is no shuffle, and one task writes each file. If ``max_files`` is None, each scan task writes one file.
    """
    rows = posts.select(*schemas.POST_COLUMNS)
    coalesced = rows if max_files is None else rows.coalesce(max_files)
    FileSystemClient(posts.sparkSession).swap_in(
        path, coalesced.write.option("maxRecordsPerFile", 0).parquet
    )


def append_to_corpus(posts: DataFrame, path: str) -> None:
    """Append ``posts`` to the corpus as new files."""
    posts.select(*schemas.POST_COLUMNS).write.parquet(path, "append")
