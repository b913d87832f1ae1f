"""Audit and maintenance queries for the windowed archive. Maintenance is a dry run on a copy in a work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.jobs import archive as jobs
from postlens.operators import archive_audit, records
from postlens.plans import sql_parts as sql
from postlens.session import work_dir
from postlens.sources import tables
from postlens.sources.archive import read_archive, overwrite_windows
from postlens.sources.corpus import append_to_corpus, read_corpus

_POST = f"id, user_id, text, location.latitude, location.longitude, has_media, {sql.to_utc('ts')} AS ts"


def summarise_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived post count and up to 20 full records from a 10% sample."""
    return jobs.summarise(spark, tables.path(data_dir, "archived_posts"))


def consolidate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a corpus of at most 100 files and read it back."""
    corpus_dir = work_dir(spark, "corpus")
    jobs.consolidate(spark, tables.path(data_dir, "archived_posts"), corpus_dir)
    has_location = F.col("location").isNotNull().alias("has_location")
    return read_corpus(spark, corpus_dir).select(
        "id", "user_id", "text", "location.*", "has_media", has_location, "ts"
    )


CONSOLIDATE_ARCHIVE_SQL = f"""
    SELECT id, user_id, text, location.latitude, location.longitude, has_media,
           location IS NOT NULL AS has_location, {sql.to_utc("ts")} AS ts
    FROM archived_posts"""


def archive_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, id, author and redelivery counts and the timestamp range for each window."""
    return archive_audit.window_profile(tables.archived_posts(spark, data_dir))


ARCHIVE_WINDOW_PROFILE_SQL = f"""
    SELECT window_end_ms, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT user_id) AS n_users,
           count(DISTINCT id) FILTER (first_window < window_end_ms) AS n_seen_before,
           count(*) FILTER (has_media) AS n_media, count(*) - count(ts) AS n_undated,
           {sql.to_utc("min(ts)")} AS first_ts, {sql.to_utc("max(ts)")} AS last_ts
    FROM (SELECT *, min(window_end_ms) OVER (PARTITION BY id) AS first_window FROM archived_posts)
    GROUP BY window_end_ms"""


def preview_archive_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 posts per window for spot-checking the ingested data."""
    preview = archive_audit.window_preview(tables.archived_posts(spark, data_dir))
    return records.flatten_location(preview).drop("layout")


PREVIEW_ARCHIVE_WINDOWS_SQL = f"""
    SELECT {_POST}, window_end_ms FROM archived_posts
    QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY id) <= 20"""


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing windows to backfill after an outage."""
    return archive_audit.find_window_gaps(tables.archived_posts(spark, data_dir))


ARCHIVE_GAPS_SQL = """
    SELECT last_before_ms, first_after_ms, (first_after_ms - last_before_ms - 1) // 300000 AS n_missing,
           rows_before, rows_after
    FROM (SELECT lag(window_end_ms) OVER in_order AS last_before_ms, window_end_ms AS first_after_ms,
                 lag(count(*)) OVER in_order AS rows_before, count(*) AS rows_after
          FROM archived_posts GROUP BY window_end_ms WINDOW in_order AS (ORDER BY window_end_ms))
    WHERE first_after_ms - last_before_ms > 300000"""


def backfill_archive_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the archive from the statuses table and return the result."""
    archive_dir = work_dir(spark, "archive")
    overwrite_windows(tables.archived_posts(spark, data_dir), archive_dir)
    jobs.backfill(spark, tables.path(data_dir, "statuses"), archive_dir)
    return records.flatten_location(read_archive(spark, archive_dir)).drop("layout")


BACKFILL_ARCHIVE_WINDOWS_SQL = f"""
    WITH replay AS (
        SELECT *, geo_location AS location, {sql.HAS_MEDIA} AS has_media, {sql.window_end_ms()} AS window_end_ms
        FROM statuses WHERE geo_location IS NOT NULL)
    SELECT {_POST}, window_end_ms FROM replay
    UNION ALL
    SELECT {_POST}, window_end_ms FROM archived_posts ANTI JOIN replay USING (window_end_ms)"""


def merge_archive_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing archived posts into a copy of the corpus and return the result."""
    corpus_dir = work_dir(spark, "corpus")
    append_to_corpus(tables.posts(spark, data_dir), corpus_dir)
    jobs.merge_missing_posts(spark, tables.path(data_dir, "archived_posts"), corpus_dir)
    return records.flatten_location(read_corpus(spark, corpus_dir))


MERGE_ARCHIVE_INTO_CORPUS_SQL = f"""
    SELECT {_POST} FROM posts
    UNION ALL
    SELECT {_POST} FROM archived_posts ANTI JOIN posts USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_end_ms) = 1"""


def reconcile_archive_with_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archive windows are fully present in the corpus and can be retired."""
    return archive_audit.reconcile(
        tables.archived_posts(spark, data_dir), tables.posts(spark, data_dir)
    )


RECONCILE_ARCHIVE_WITH_CORPUS_SQL = f"""
    WITH corpus AS (SELECT {_POST} FROM posts),
    checked AS (
        SELECT window_end_ms, id IN (SELECT id FROM corpus) AS known,
               EXISTS (FROM corpus c
                       WHERE c.id = a.id
                         AND (c.user_id, c.text, c.latitude, c.longitude, c.has_media, c.ts) IS NOT DISTINCT FROM
                             (a.user_id, a.text, a.latitude, a.longitude, a.has_media, a.ts)) AS alike
        FROM (SELECT DISTINCT window_end_ms, {_POST} FROM archived_posts) a)
    SELECT window_end_ms, count(*) AS n_ids, count(*) FILTER (NOT known) AS n_missing,
           count(*) FILTER (alike) AS n_matched, count(*) FILTER (known AND NOT alike) AS n_differing,
           bool_and(alike) AS complete
    FROM checked GROUP BY window_end_ms"""
