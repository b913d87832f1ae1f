"""Density maps, author home locations and movement between cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import maps as jobs
from postlens.models.centres import activity_centres
from postlens.operators import authors, density, hotspots
from postlens.plans import sql_parts as sql
from postlens.session import work_dir
from postlens.sources import tables
from postlens.sources.maps import read_map, read_tiles


def _bounding_boxes_sql(length: int) -> str:
    width = f"(360 / 2 ** {(5 * length + 1) // 2})"
    height = f"(180 / 2 ** {5 * length // 2})"
    return f"""(
        SELECT geohash, c, x * {width} - 180 AS west, y * {height} - 90 AS south,
               (x + 1) * {width} - 180 AS east, (y + 1) * {height} - 90 AS north
        FROM {sql.cell_counts_subquery(length)})"""


def _levels_sql(max_length: int) -> str:
    return f"""(
        SELECT left(geohash, n) AS geohash, n::INTEGER AS hash_length, count(*) AS c
        FROM (SELECT geohash, unnest(generate_series(1, {max_length})) AS n FROM {sql.geohash_subquery(max_length)})
        GROUP BY ALL)"""


_DESCRIPTION = "'geohash: ' || geohash || ', tweets: ' || c"
_RING = "[[west, north], [east, north], [east, south], [west, south], [west, north]]"


def assign_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's 12-character geohash, or null if its coordinates are missing or invalid."""
    return density.with_geohash(tables.posts(spark, data_dir), 12).select(
        "id", "geohash"
    )


ASSIGN_GEOHASH_SQL = f"""
    SELECT id, geohash FROM {sql.geohash_subquery(12)}
    UNION ALL
    SELECT id, NULL FROM posts WHERE {sql.is_valid_point("location")} IS NOT TRUE"""


def cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank length-5 geohash cells by their share of all posts."""
    return density.ranked_density(tables.posts(spark, data_dir), 5)


CELL_DENSITY_SQL = f"""
    SELECT geohash, c, 100 * c / sum(c) OVER () AS p, c / max(c) OVER () AS p_scaled,
           row_number() OVER (ORDER BY c DESC, geohash) AS rank
    FROM {sql.cell_counts_subquery(5)}"""


def cell_bounds_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box and posts per square kilometre of each length-6 geohash cell."""
    return density.density_by_area(tables.posts(spark, data_dir), 6)


CELL_BOUNDS_AND_AREA_SQL = f"""
    SELECT *, 6371 ** 2 * radians(east - west)
              * 2 * cos(radians(north + south) / 2) * sin(radians(north - south) / 2) AS area_km2,
           c / area_km2 AS posts_per_km2
    FROM {_bounding_boxes_sql(6)}"""


def export_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export length-3 geohash cells as one GeoJSON document and read its features back."""
    path = f"{work_dir(spark, 'map')}/{jobs.MAP}"
    jobs.export_map(spark, tables.path(data_dir, "posts"), 3, path)
    return read_map(spark, path)


EXPORT_DENSITY_MAP_SQL = f"""
    SELECT geohash, row_number() OVER (ORDER BY c DESC, geohash) AS feature_no, geohash AS title,
           {_DESCRIPTION} AS description, 0.5::DOUBLE AS stroke_opacity, '#ff0000' AS fill,
           c / max(c) OVER () AS fill_opacity, {_RING} AS ring
    FROM {_bounding_boxes_sql(3)}"""


def export_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export length-6 geohash cells as one GeoJSON tile per two-character prefix and read them back."""
    tiles_dir = work_dir(spark, "tiles")
    jobs.export_tiles(spark, tables.path(data_dir, "posts"), 6, 2, tiles_dir)
    return read_tiles(spark, tiles_dir).select(
        "geohash", "tile", "feature_no", "description", "fill_opacity", "ring"
    )


EXPORT_DENSITY_TILES_SQL = f"""
    SELECT geohash, left(geohash, 2) AS tile,
           row_number() OVER (PARTITION BY left(geohash, 2) ORDER BY c DESC, geohash) AS feature_no,
           {_DESCRIPTION} AS description, c / max(c) OVER () AS fill_opacity, {_RING} AS ring
    FROM {_bounding_boxes_sql(6)}"""


def density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post density at every geohash length from 1 to 8."""
    return density.pyramid(tables.posts(spark, data_dir), 8)


DENSITY_PYRAMID_SQL = f"""
    SELECT geohash, hash_length, nullif(left(geohash, hash_length - 1), '') AS parent, c,
           100 * c / sum(c) OVER per_length AS p, c / max(c) OVER per_length AS p_scaled
    FROM {_levels_sql(8)} WINDOW per_length AS (PARTITION BY hash_length)"""


def cell_media_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the media rate and the top user's share of posts per length-4 geohash cell."""
    return authors.cell_media_and_users(tables.posts(spark, data_dir), 4)


CELL_MEDIA_AND_USERS_SQL = f"""
    SELECT geohash, sum(n)::BIGINT AS c, sum(media)::BIGINT AS n_media, n_media / c AS media_rate,
           count(*) AS n_users, first(user_id ORDER BY n DESC, user_id) AS top_user_id, max(n) / c AS top_user_share
    FROM (SELECT geohash, user_id, count(*) AS n, count(*) FILTER (has_media) AS media
          FROM {sql.geohash_subquery(4)} GROUP BY ALL)
    GROUP BY geohash"""


def daily_density_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density per UTC day and length-4 geohash cell, with the day-over-day change in post count."""
    return density.daily_frames(tables.posts(spark, data_dir), 4)


DAILY_DENSITY_FRAMES_SQL = f"""
    WITH frames AS (
        SELECT {sql.POST_DAY} AS post_day, geohash, count(*) AS c
        FROM {sql.geohash_subquery(4)} WHERE ts IS NOT NULL GROUP BY ALL)
    SELECT f.*, 100 * f.c / sum(f.c) OVER per_day AS p, f.c / max(f.c) OVER per_day AS p_scaled,
           f.c - coalesce(earlier.c, 0) AS c_change
    FROM frames f LEFT JOIN frames earlier ON earlier.geohash = f.geohash AND earlier.post_day = f.post_day - 1
    WINDOW per_day AS (PARTITION BY f.post_day)"""


def smoothed_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map by averaging each length-5 geohash cell with its neighbours."""
    return density.smoothed_density(tables.posts(spark, data_dir), 5)


SMOOTHED_CELL_DENSITY_SQL = f"""
    WITH around AS (
        SELECT c, step = 4 AS own,
               {{'latitude': (y + step % 3 - 0.5) * 180 / 4096 - 90,
                 'longitude': ((x + step // 3 + 8191) % 8192 + 0.5) * 360 / 8192 - 180}} AS location
        FROM (SELECT *, unnest(range(9)) AS step FROM {sql.cell_counts_subquery(5)}))
    SELECT *, smoothed / max(smoothed) OVER () AS smoothed_scaled
    FROM (SELECT geohash, sum(if(own, c, 0))::BIGINT AS c, sum(c)::BIGINT AS block_c,
                 block_c / if(y IN (0, 4095), 6, 9) AS smoothed
          FROM {sql.geohash_subquery(5, "around")} GROUP BY geohash, y)"""


def home_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents, visitors and their posts per length-4 geohash cell."""
    return authors.home_cell_density(tables.posts(spark, data_dir), 4)


HOME_CELL_DENSITY_SQL = f"""
    WITH visits AS (
        SELECT geohash, count(*) AS n,
               row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, geohash) = 1 AS home
        FROM {sql.geohash_subquery(4)} GROUP BY geohash, user_id)
    SELECT geohash, count(*) FILTER (home) AS n_residents,
           100 * n_residents / (SELECT count(*) FROM visits WHERE home) AS p_residents,
           count(*) FILTER (NOT home) AS n_visitors,
           sum(if(home, n, 0))::BIGINT AS resident_posts, sum(if(home, 0, n))::BIGINT AS visitor_posts
    FROM visits GROUP BY geohash"""


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count author moves between length-3 geohash cells for an origin-destination flow map."""
    return authors.cell_flows(tables.posts(spark, data_dir), 3)


CELL_FLOWS_SQL = f"""
    SELECT from_cell, to_cell, count(*) AS n_moves, count(DISTINCT user_id) AS n_users
    FROM (SELECT user_id, lag(geohash) OVER (PARTITION BY user_id ORDER BY ts, id, geohash) AS from_cell,
                 geohash AS to_cell
          FROM {sql.geohash_subquery(3)} WHERE ts IS NOT NULL)
    WHERE from_cell <> to_cell GROUP BY ALL"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent length-5 geohash cells with at least three posts into connected components."""
    return hotspots.hotspot_regions(tables.posts(spark, data_dir), 5)


HOTSPOT_REGIONS_SQL = f"""
    WITH RECURSIVE dense AS (SELECT * FROM {sql.cell_counts_subquery(5)} WHERE c >= 3),
    links AS (
        SELECT a.geohash AS a, b.geohash AS b
        FROM (SELECT *, unnest(range(9)) AS step FROM dense) a
        JOIN dense b ON b.x = (a.x + step // 3 + 8191) % 8192 AND b.y = a.y + step % 3 - 1),
    reached (geohash, origin) AS (
        SELECT geohash, geohash FROM dense
        UNION
        SELECT b, origin FROM reached JOIN links ON a = geohash WHERE origin < b)
    SELECT geohash, c, region_id, count(*) OVER per_region AS region_cells,
           (sum(c) OVER per_region)::BIGINT AS region_posts
    FROM dense JOIN (SELECT geohash, min(origin) AS region_id FROM reached GROUP BY geohash) USING (geohash)
    WINDOW per_region AS (PARTITION BY region_id)"""


def adaptive_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subdivide cells until each contains at most 1/200 of the posts or reaches the maximum geohash length."""
    return density.adaptive_cells(tables.posts(spark, data_dir), 200)


ADAPTIVE_DENSITY_CELLS_SQL = f"""
    WITH levels AS (SELECT *, sum(c) OVER (PARTITION BY hash_length) AS total FROM {_levels_sql(12)})
    SELECT geohash, hash_length, c, 100 * c / total AS p
    FROM levels
    WHERE (200 * c <= total OR hash_length = 12)
      AND (hash_length = 1 OR left(geohash, -1) IN (SELECT geohash FROM levels WHERE 200 * c > total))"""


def cluster_post_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster post locations into 20 activity centres, independent of cell boundaries."""
    return activity_centres(tables.posts(spark, data_dir), 20)
