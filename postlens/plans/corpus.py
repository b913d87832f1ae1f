"""Corpus queries: record projection, profiling, sampling and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import authors, profile, records, sampling
from postlens.plans import sql_parts as sql
from postlens.sources import tables


def project_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every status, geotagged or not, to a labelled post record."""
    posts = records.with_label(records.to_posts(tables.statuses(spark, data_dir)))
    return posts.select("id", "user_id", "text", "location", "has_media", "label", "ts")


PROJECT_STATUSES_SQL = f"""
    SELECT id, user_id, text, geo_location AS location, {sql.HAS_MEDIA} AS has_media,
           has_media::DOUBLE AS label, {sql.to_utc("ts")} AS ts
    FROM statuses"""


def describe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of the corpus's numeric columns."""
    return profile.describe(tables.posts(spark, data_dir))


DESCRIBE_POSTS_SQL = " UNION ALL ".join(
    f"""SELECT '{col_name}' AS column_name, count({col_name}) AS n, avg({col_name}) AS mean, stddev_samp({col_name}) AS stddev,
               min({col_name}) AS min_value, max({col_name}) AS max_value
        FROM posts"""
    for col_name in ("id", "user_id")
)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts with and without media, and index the labels by descending frequency."""
    return profile.class_balance(tables.posts(spark, data_dir))


CLASS_BALANCE_SQL = """
    SELECT has_media, n, n / sum(n) OVER () AS share, has_media::DOUBLE AS label,
           (row_number() OVER (ORDER BY n DESC, has_media) - 1)::DOUBLE AS indexed_label
    FROM (SELECT has_media, count(*) AS n FROM posts GROUP BY has_media)"""


def corpus_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts with each data quality issue that would break or bias the map, word and training jobs."""
    return profile.data_quality_report(tables.posts(spark, data_dir))


CORPUS_FAULT_REPORT_SQL = f"""
    WITH faults (fault, n) AS (
        SELECT 'null_text', count(*) FROM posts WHERE text IS NULL
        UNION ALL SELECT 'blank_text', count(*) FROM posts WHERE regexp_full_match(text, '{sql.WHITESPACE_PATTERN}*')
        UNION ALL SELECT 'null_location', count(*) FROM posts WHERE location IS NULL
        UNION ALL SELECT 'bad_point', count(location) FROM posts WHERE {sql.is_valid_point("location")} IS NOT TRUE
        UNION ALL SELECT 'null_ts', count(*) FROM posts WHERE ts IS NULL
        UNION ALL SELECT 'repeated_id', count(*) - count(DISTINCT id) FROM posts)
    SELECT fault, n, n / (SELECT nullif(count(*), 0) FROM posts) AS share FROM faults"""


def sample_posts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the corpus, selected by id hash."""
    return records.flatten_location(
        sampling.sample_by_id(tables.posts(spark, data_dir), 0.1)
    )


SAMPLE_POSTS_BY_ID_SQL = f"""
    SELECT id, user_id, text, location.latitude, location.longitude, has_media, {sql.to_utc("ts")} AS ts
    FROM posts WHERE {sql.draw("sample")} < 0.1"""


def split_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled examples 70/30 into training and test sets by id hash."""
    return sampling.with_split(
        records.to_labelled_examples(tables.posts(spark, data_dir)), 0.7
    )


SPLIT_LABELLED_EXAMPLES_SQL = f"""
    SELECT id, text, has_media::DOUBLE AS label, if({sql.draw("split")} < 0.7, 'train', 'test') AS split
    FROM posts"""


def hourly_post_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, distinct author count and media rate for each UTC hour."""
    return profile.hourly_profile(tables.posts(spark, data_dir))


HOURLY_POST_PROFILE_SQL = f"""
    SELECT {sql.utc_hour("ts")} AS hour_start, count(*) AS n_posts, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (has_media) AS n_media, n_media / n_posts AS media_rate
    FROM posts WHERE ts IS NOT NULL GROUP BY hour_start"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-author activity metrics that help identify automated accounts."""
    return authors.activity_profile(tables.posts(spark, data_dir))


USER_ACTIVITY_PROFILE_SQL = f"""
    SELECT user_id, count(*) AS n_posts, 100 * count(*) / (SELECT count(*) FROM posts) AS p,
           count(DISTINCT id) AS n_ids, count(DISTINCT text) AS n_texts, count(*) FILTER (has_media) AS n_media,
           {sql.to_utc("min(ts)")} AS first_ts, {sql.to_utc("max(ts)")} AS last_ts,
           count(DISTINCT {sql.utc_hour("ts")}) AS n_hours
    FROM posts GROUP BY user_id"""
