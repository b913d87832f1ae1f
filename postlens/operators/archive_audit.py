"""Profiling of the window archive and reconciliation against the corpus.

Traffic bursts skew individual windows and redeliveries skew individual ids, so every join is against deduplicated
keys, and a window's rows are never collected into a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.clock import WINDOW_MS
from postlens.operators.lookups import prefilter_by_id_range
from postlens.operators.ordering import consecutive_pairs, top_k_per_group
from postlens.operators.profile import PREVIEW_ROWS
from postlens.session import freeze


def window_preview(archive: DataFrame, max_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``max_rows`` rows per window, choosing those with the smallest ids."""
    return top_k_per_group(archive, "window_end_ms", ["id"], max_rows).drop("rank")


def window_profile(archive: DataFrame) -> DataFrame:
    """Return each window's row, id and author counts, the number of ids seen in earlier windows, and its time range."""
    window_stats = archive.groupBy("window_end_ms").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if("has_media").alias("n_media"),
        F.count_if(F.col("ts").isNull()).alias("n_undated"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    first_windows = archive.groupBy("id").agg(
        F.min("window_end_ms").alias("window_end_ms")
    )
    new_id_counts = first_windows.groupBy("window_end_ms").agg(
        F.count("*").alias("n_new")
    )
    return window_stats.join(new_id_counts, "window_end_ms", "left").select(
        "window_end_ms",
        "n_rows",
        "n_ids",
        "n_users",
        (F.col("n_ids") - F.zeroifnull("n_new")).alias("n_seen_before"),
        "n_media",
        "n_undated",
        "first_ts",
        "last_ts",
    )


def find_window_gaps(archive: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return one row for each run of missing windows between two archived windows."""
    window_counts = archive.groupBy("window_end_ms").agg(F.count("*").alias("n_rows"))
    gap_ms = F.col("current.window_end_ms") - F.col("previous.window_end_ms")
    return consecutive_pairs(window_counts, gap_ms > window_ms).select(
        F.col("previous.window_end_ms").alias("last_before_ms"),
        F.col("current.window_end_ms").alias("first_after_ms"),
        (F.ceil(gap_ms / window_ms) - 1).alias("n_missing"),
        F.col("previous.n_rows").alias("rows_before"),
        F.col("current.n_rows").alias("rows_after"),
    )


def find_missing_posts(archive: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return one post for each archived id that is missing from the corpus, taken from its earliest window."""
    earliest = archive.groupBy("id").agg(
        F.min_by(F.struct(*schemas.POST_COLUMNS), "window_end_ms").alias("post")
    )
    corpus_ids = prefilter_by_id_range(corpus, archive).select("id").distinct()
    return earliest.join(corpus_ids, "id", "left_anti").select("post.*")


def reconcile(archive: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count each window's ids that are missing from the corpus, match it exactly, or exist only with other values."""
    # Structs compare field by field with null equal to null and NaN equal to NaN.
    record = F.struct(
        "id",
        "user_id",
        "text",
        "location.latitude",
        "location.longitude",
        "has_media",
        "ts",
    )
    archive_records = archive.select(
        "window_end_ms", "id", record.alias("record")
    ).distinct()
    corpus_records = freeze(
        prefilter_by_id_range(corpus, archive).select(record.alias("record")).distinct()
    )
    corpus_ids = corpus_records.select(
        "record.id", F.lit(True).alias("known")
    ).distinct()
    return (
        archive_records.join(
            corpus_records.withColumn("matched", F.lit(True)), "record", "left"
        )
        .join(corpus_ids, "id", "left")
        .groupBy("window_end_ms")
        .agg(
            F.count("*").alias("n_ids"),
            (F.count("*") - F.count("known")).alias("n_missing"),
            F.count("matched").alias("n_matched"),
            (F.count("known") - F.count("matched")).alias("n_differing"),
            (F.count("matched") == F.count("*")).alias("complete"),
        )
    )
