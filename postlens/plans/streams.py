"""Streaming jobs over statuses. Each drains the stream into a work directory and reads the result back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.operators import records
from postlens.plans import sql_parts as sql
from postlens.session import work_dir
from postlens.sources import tables
from postlens.sources.archive import read_archive
from postlens.streaming import ingest, monitors

_ARRIVAL_WINDOW = f"{sql.window_end_ms()} AS window_end_ms"
_CREATION_WINDOW_END = sql.window_end_ms("coalesce(ts, received_at)")
_POST = f"""id, user_id, text, geo_location.latitude, geo_location.longitude, {sql.HAS_MEDIA} AS has_media,
            {sql.to_utc("ts")} AS ts"""


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery], **options
) -> str:
    output = work_dir(spark, "stream")
    start(
        tables.status_stream(spark, data_dir), output=output, drain=True, **options
    ).awaitTermination()
    return output


def ingest_geotagged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive geotagged posts, partitioned by five-minute arrival-time window."""
    archive = read_archive(
        spark, _run_stream_to_completion(spark, data_dir, ingest.start_archive)
    )
    return records.flatten_location(archive).drop("layout")


INGEST_GEOTAGGED_STREAM_SQL = (
    f"SELECT {_POST}, {_ARRIVAL_WINDOW} FROM statuses WHERE geo_location IS NOT NULL"
)


def stream_event_time_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive geotagged posts, partitioned by five-minute event-time window."""
    archive = read_archive(
        spark,
        _run_stream_to_completion(
            spark, data_dir, ingest.start_archive, by_event_time=True
        ),
    )
    return records.flatten_location(archive).drop("layout")


STREAM_EVENT_TIME_ARCHIVE_SQL = f"""
    SELECT {_POST}, {_CREATION_WINDOW_END} AS window_end_ms FROM statuses WHERE geo_location IS NOT NULL"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate statuses by id, keeping the first delivery."""
    output = _run_stream_to_completion(spark, data_dir, ingest.start_first_deliveries)
    return records.flatten_location(ingest.read_first_deliveries(spark, output))


STREAM_DROP_REDELIVERIES_SQL = f"""
    SELECT {_POST}, {sql.to_utc("received_at")} AS received_at FROM statuses
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY statuses.received_at) = 1"""


def stream_sample_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 30% sample of the stream by hashing status ids."""
    sample = ingest.read_sample(
        spark, _run_stream_to_completion(spark, data_dir, ingest.start_sample)
    )
    return sample.select("id", "user_id", "text", "has_media", "window_end_ms")


STREAM_SAMPLE_STATUSES_SQL = f"""
    SELECT id, user_id, text, {sql.HAS_MEDIA} AS has_media, {_ARRIVAL_WINDOW}
    FROM statuses WHERE {sql.draw("sample")} < 0.3"""


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, geotagged and media statuses per five-minute arrival-time window."""
    return monitors.read_window_counts(
        spark, _run_stream_to_completion(spark, data_dir, monitors.start_window_counts)
    )


STREAM_WINDOW_COUNTS_SQL = f"""
    SELECT {_ARRIVAL_WINDOW}, count(*) AS n_statuses, count(geo_location) AS n_geotagged,
           count(*) FILTER ({sql.HAS_MEDIA}) AS n_media
    FROM statuses GROUP BY ALL"""


def stream_sliding_media_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of statuses with media over a 30-minute window that slides every five minutes."""
    return monitors.read_media_rate(
        spark, _run_stream_to_completion(spark, data_dir, monitors.start_media_rate)
    )


STREAM_SLIDING_MEDIA_RATE_SQL = f"""
    SELECT window_end_ms, count(*) AS n_statuses, count(*) FILTER ({sql.HAS_MEDIA}) AS n_media,
           n_media / n_statuses AS media_rate
    FROM (SELECT media_entities, {_CREATION_WINDOW_END} + 300000 * unnest(range(6)) AS window_end_ms FROM statuses)
    GROUP BY window_end_ms"""


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late statuses per event-time window, with a one-minute grace period after it ends."""
    return monitors.read_late_arrivals(
        spark, _run_stream_to_completion(spark, data_dir, monitors.start_late_arrivals)
    )


STREAM_LATE_ARRIVALS_SQL = f"""
    SELECT window_end_ms, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
           {sql.to_utc("max(received_at)")} AS last_received_at
    FROM (SELECT received_at, {_CREATION_WINDOW_END} AS window_end_ms,
                 epoch_us(received_at) > (window_end_ms + 60000) * 1000 AS late
          FROM statuses)
    GROUP BY window_end_ms"""


def stream_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running status density per length-5 geohash cell."""
    return monitors.read_density(
        spark,
        _run_stream_to_completion(spark, data_dir, monitors.start_density, length=5),
    )


STREAM_DENSITY_MAP_SQL = f"""
    SELECT geohash, count(*) AS c, 100 * c / sum(c) OVER () AS p, c / max(c) OVER () AS p_scaled,
           {sql.to_utc("max(received_at)")} AS last_received_at
    FROM {sql.geohash_subquery(5, "statuses", "geo_location")} GROUP BY geohash"""


def stream_window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per five-minute arrival-time window."""
    return monitors.read_top_words(
        spark, _run_stream_to_completion(spark, data_dir, monitors.start_window_words)
    )


STREAM_WINDOW_TOP_WORDS_SQL = f"""
    SELECT window_end_ms,
           (row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, word))::INTEGER AS rank,
           word, count(*) AS c
    FROM (SELECT {_ARRIVAL_WINDOW}, unnest({sql.WORDS}) AS word FROM statuses)
    GROUP BY window_end_ms, word QUALIFY rank <= 20"""


def stream_approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's heavy hitters (at least 0.1% of all words) using a fixed-size sketch."""
    return monitors.read_frequent_words(
        spark, _run_stream_to_completion(spark, data_dir, monitors.start_frequent_words)
    )


def stream_unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary token rate against the corpus, per five-minute arrival-time window."""
    output = _run_stream_to_completion(
        spark,
        data_dir,
        monitors.start_unknown_tokens,
        corpus=tables.posts(spark, data_dir),
    )
    return monitors.read_unknown_tokens(spark, output)


STREAM_UNKNOWN_TOKEN_RATE_SQL = f"""
    WITH live AS (SELECT {_ARRIVAL_WINDOW}, {sql.TOKENS} AS tokens FROM statuses),
    strangers AS (
        SELECT window_end_ms, count(*) AS n
        FROM (SELECT window_end_ms, unnest(tokens) AS token FROM live)
        ANTI JOIN (SELECT DISTINCT unnest({sql.TOKENS}) AS token FROM posts) USING (token) GROUP BY ALL)
    SELECT window_end_ms, count(*) AS n_statuses, sum(len(tokens))::BIGINT AS n_tokens,
           coalesce(any_value(n), 0) AS n_unknown, n_unknown / nullif(n_tokens, 0) AS unknown_rate
    FROM live LEFT JOIN strangers USING (window_end_ms) GROUP BY window_end_ms"""
