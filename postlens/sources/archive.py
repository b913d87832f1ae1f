"""Read and write the window archive, which has one Parquet directory of posts per five-minute window.

The new layout names directories ``window_end_ms=<end>``, which supports partition discovery and pruning.
The old layout names them ``<end>.parquet``. An archive may contain both layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.session import bulk_listing
from postlens.sources.corpus import LEGACY_COLUMNS, normalise_legacy_columns
from postlens.sources.files import FileSystemClient
from postlens.sources.folders import (
    cluster_by_partition,
    input_folder_name,
    overwrite_partitions,
)

WINDOW_COLUMN = "window_end_ms"

_NEW_LAYOUT_GLOB = f"{WINDOW_COLUMN}=*"
_OLD_LAYOUT_GLOB = "{-,[0-9]}*.parquet"
# Marks an old-layout directory whose window has been overwritten. Its files remain but are ignored on read.
_REPLACED_MARKER = "_REPLACED"


def _read_new_layout(spark: SparkSession, root: str, mixed: bool) -> DataFrame:
    reader = spark.read.schema(schemas.ARCHIVED_POST)
    posts = (
        reader.option("basePath", root).parquet(f"{root}/{_NEW_LAYOUT_GLOB}")
        if mixed
        else reader.parquet(root)
    )
    return posts.withColumn("layout", F.lit("new"))


def _list_old_layout_windows(
    fs: FileSystemClient, root: str, marker: str = ""
) -> set[int]:
    """Return the windows with an old-layout directory, optionally only those containing ``marker``."""
    paths = fs.glob(f"{root}/{_OLD_LAYOUT_GLOB}/{marker}")
    return {int(path.rpartition(".parquet")[0].rpartition("/")[2]) for path in paths}


def _read_old_layout(spark: SparkSession, root: str) -> DataFrame:
    raw_posts = spark.read.schema(f"{schemas.POST}, {LEGACY_COLUMNS}").parquet(
        f"{root}/{_OLD_LAYOUT_GLOB}"
    )
    window = F.substring_index(input_folder_name(), ".", 1).cast("bigint")
    current = raw_posts.filter(
        ~window.isin(
            _list_old_layout_windows(FileSystemClient(spark), root, _REPLACED_MARKER)
        )
    )
    return normalise_legacy_columns(
        current.withColumns({WINDOW_COLUMN: window, "layout": F.lit("old")})
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read all windows into one DataFrame of posts, with ``window_end_ms`` and ``layout`` ('old' or 'new').

    ``root`` may also be a compacted, unpartitioned archive that stores the window as a data column.
    """
    fs = FileSystemClient(spark)
    with bulk_listing(spark):
        if not fs.has_folder(f"{root}/{_OLD_LAYOUT_GLOB}"):
            return _read_new_layout(spark, root, mixed=False)
        if not fs.has_folder(f"{root}/{_NEW_LAYOUT_GLOB}"):
            return _read_old_layout(spark, root)
        return _read_new_layout(spark, root, mixed=True).unionByName(
            _read_old_layout(spark, root)
        )


def overwrite_windows(posts: DataFrame, root: str) -> None:
    """Overwrite the window partitions present in ``posts``, leaving all others untouched.

    The write is idempotent, so an interrupted call can be recovered by retrying it.
    """
    spark = posts.sparkSession
    rows = cluster_by_partition(
        posts.select(*schemas.POST_COLUMNS, WINDOW_COLUMN), WINDOW_COLUMN
    )
    overwrite_partitions(rows, root, WINDOW_COLUMN)

    fs = FileSystemClient(spark)
    if old_layout_windows := _list_old_layout_windows(fs, root):
        written_windows = {
            window for (window,) in posts.select(WINDOW_COLUMN).distinct().collect()
        }
        for window in written_windows & old_layout_windows:
            fs.touch(f"{root}/{window}.parquet/{_REPLACED_MARKER}")
