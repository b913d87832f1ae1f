"""Raw feed queries: parsing, health monitoring and the end-to-end feed-to-map pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.jobs.maps import feed_to_map
from postlens.operators import feed
from postlens.plans import sql_parts as sql
from postlens.session import work_dir
from postlens.sources import tables
from postlens.streaming import ingest


def _has_json_type_sql(path: str, json_types: str, document: str = "j") -> str:
    return (
        f"coalesce(json_type({document}, '{path}'), 'NULL') IN ('NULL', {json_types})"
    )


def _is_id_sql(path: str, document: str = "j") -> str:
    is_integer = _has_json_type_sql(path, "'BIGINT', 'UBIGINT'", document)
    return f"({is_integer} AND try_cast({document} ->> '{path}' AS BIGINT) IS NOT NULL)"


_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_STRING = "'VARCHAR'"
_OBJECT = "'OBJECT'"
_ARRAY = "'ARRAY'"

_LINES = rf"""(
    SELECT *, CASE WHEN regexp_full_match(payload, '{sql.WHITESPACE_PATTERN}*') THEN 'blank'
                   WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN fault IS NULL THEN 'status'
                   WHEN list_has_any(json_keys(j), ['delete', 'limit']) THEN 'notice'
                   ELSE 'bad ' || fault END AS verdict
    FROM (SELECT *, try_cast(payload AS JSON) AS j, CASE
              WHEN NOT {_is_id_sql("$.id")} THEN 'id'
              WHEN NOT {_is_id_sql("$.user.id")} THEN 'user.id'
              WHEN NOT {_has_json_type_sql("$.text", _STRING)} THEN 'text'
              WHEN NOT {_has_json_type_sql("$.geoLocation", _OBJECT)} THEN 'geoLocation'
              WHEN NOT {_has_json_type_sql("$.geoLocation.latitude", _NUMBER)} THEN 'geoLocation.latitude'
              WHEN NOT {_has_json_type_sql("$.geoLocation.longitude", _NUMBER)} THEN 'geoLocation.longitude'
              WHEN NOT {_has_json_type_sql("$.mediaEntities", _ARRAY)} OR NOT list_bool_and([
                  {_has_json_type_sql("$", _OBJECT, "e")} AND ((e ->> '$.id') IS NULL OR {_is_id_sql("$.id", "e")})
                  FOR e IN json_extract(j, '$.mediaEntities[*]')]) THEN 'mediaEntities'
              WHEN (j ->> '$.ts') IS NOT NULL AND (try_cast(j ->> '$.ts' AS TIMESTAMPTZ) IS NULL
                  OR NOT regexp_matches(j ->> '$.ts', 'T[\d:.]+(Z|[+-][\d:]+)$')) THEN 'ts' END AS fault
          FROM feed_lines))"""

_STATUSES = f"""(
    SELECT *, {{'latitude': try_cast(j ->> '$.geoLocation.latitude' AS DOUBLE),
                'longitude': try_cast(j ->> '$.geoLocation.longitude' AS DOUBLE)}} AS location
    FROM {_LINES} WHERE verdict = 'status')"""


def _run_feed_parser(spark: SparkSession, data_dir: str) -> str:
    output_dir = work_dir(spark, "parsed-feed")
    ingest.start_feed_parser(
        tables.feed_line_stream(spark, data_dir), output_dir, drain=True
    ).awaitTermination()
    return output_dir


def parse_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming feed parser and return the valid statuses as typed records."""
    return ingest.read_parsed_statuses(spark, _run_feed_parser(spark, data_dir)).select(
        "line_id",
        "id",
        "user_id",
        "text",
        F.col("geo_location").isNotNull().alias("has_location"),
        "geo_location.*",
        F.zeroifnull(F.array_size("media_entities")).alias("n_media"),
        "ts",
    )


PARSE_STATUS_FEED_SQL = f"""
    SELECT line_id, (j ->> '$.id')::BIGINT AS id, (j ->> '$.user.id')::BIGINT AS user_id, j ->> '$.text' AS text,
           (j ->> '$.geoLocation') IS NOT NULL AS has_location, location.latitude, location.longitude,
           coalesce(json_array_length(j, '$.mediaEntities'), 0)::INTEGER AS n_media,
           {sql.to_utc("(j ->> '$.ts')::TIMESTAMPTZ")} AS ts
    FROM {_STATUSES}"""


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming parser's quarantined lines with their rejection reasons, for diagnosing upstream issues."""
    return ingest.read_quarantine(spark, _run_feed_parser(spark, data_dir)).select(
        "line_id", "payload", "reason"
    )


QUARANTINE_FEED_LINES_SQL = f"SELECT line_id, payload, verdict AS reason FROM {_LINES} WHERE verdict <> 'status'"


def feed_health_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses, keep-alives, notices and invalid lines per five-minute arrival window."""
    return feed.health_by_window(tables.feed_lines(spark, data_dir))


FEED_HEALTH_BY_WINDOW_SQL = f"""
    SELECT {sql.window_end_ms()} AS window_end_ms, count(*) AS n_lines,
           count(*) FILTER (verdict = 'status') AS n_status, count(*) FILTER (verdict = 'blank') AS n_blank,
           count(*) FILTER (verdict = 'notice') AS n_notice, n_lines - n_status - n_blank - n_notice AS n_broken
    FROM {_LINES} GROUP BY window_end_ms"""


def feed_to_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density map from the feed via the archive and corpus, and return its length-3 geohash cells."""
    return feed_to_map(
        tables.feed_line_stream(spark, data_dir), work_dir(spark, "feed-to-map"), 3
    )


FEED_TO_DENSITY_MAP_SQL = f"""
    SELECT geohash, c, 100 * c / sum(c) OVER () AS p, c / max(c) OVER () AS p_scaled
    FROM {sql.cell_counts_subquery(3, _STATUSES)}"""


def stream_apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's delete notices and return the remaining statuses plus one tombstone per deleted id."""
    output_dir = work_dir(spark, "deletions")
    ingest.start_applying_deletions(
        tables.feed_line_stream(spark, data_dir), output_dir, drain=True
    ).awaitTermination()
    return ingest.read_statuses_and_deletions(spark, output_dir).select(
        "line_id", "id", "user_id", "text", "deleted"
    )


STREAM_APPLY_DELETE_NOTICES_SQL = f"""
    WITH notices AS (
        SELECT min(line_id) AS line_id, try_cast(j ->> '$.delete.status.id' AS BIGINT) AS id
        FROM {_LINES} WHERE verdict = 'notice' AND {_is_id_sql("$.delete.status.id")} GROUP BY 2)
    SELECT line_id, id, user_id, text, false AS deleted FROM ({PARSE_STATUS_FEED_SQL}) ANTI JOIN notices USING (id)
    UNION ALL SELECT line_id, id, NULL, NULL, true FROM notices"""
