"""Convert statuses into the post records and labelled examples used by downstream steps.

Every transformation is a projection or a filter, and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import clock


def has_media(entities_col: str = "media_entities") -> Column:
    """Return true if the media array is non-empty and false otherwise, never null."""
    return F.coalesce(F.array_size(entities_col) > 0, F.lit(False))


def label(flag_col: str = "has_media") -> Column:
    """Convert a boolean column to a binary label: 1.0 for true, 0.0 for false or null."""
    return F.when(F.col(flag_col), 1.0).otherwise(0.0)


def to_posts(statuses: DataFrame) -> DataFrame:
    """Project statuses to the post schema plus ``received_at``. ``location`` is null if there is no geotag."""
    return statuses.select(
        "id",
        "user_id",
        "text",
        F.col("geo_location").alias("location"),
        has_media().alias("has_media"),
        "ts",
        "received_at",
    )


def filter_geotagged(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null location, without validating the coordinates."""
    return posts.filter(F.col("location").isNotNull())


def with_window(df: DataFrame, time_col: str | Column = "received_at") -> DataFrame:
    """Add ``window_end_ms``, the end of the five-minute window containing ``time_col``."""
    return df.withColumn("window_end_ms", clock.window_end_ms(time_col))


def to_archive_rows(
    statuses: DataFrame, time_col: str | Column = "received_at"
) -> DataFrame:
    """Convert statuses to archive rows: geotagged posts, each assigned to a window by ``time_col``."""
    return with_window(filter_geotagged(to_posts(statuses)), time_col).drop(
        "received_at"
    )


def with_label(posts: DataFrame) -> DataFrame:
    """Add a numeric ``label`` indicating whether the post has media."""
    return posts.withColumn("label", label())


def to_labelled_examples(posts: DataFrame) -> DataFrame:
    """Return ``(id, text, label)`` rows for model training."""
    return posts.select("id", "text", label().alias("label"))


def flatten_location(posts: DataFrame) -> DataFrame:
    """Replace the ``location`` struct with top-level ``latitude`` and ``longitude`` columns."""
    return posts.select(
        *("location.*" if name == "location" else name for name in posts.columns)
    )
