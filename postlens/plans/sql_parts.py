"""DuckDB SQL fragments shared by the ``*_SQL`` statements in this package."""

from __future__ import annotations

from postlens.functions.geohash import ALPHABET

WHITESPACE_PATTERN = r"[ \t-\r]"

HAS_MEDIA = "coalesce(len(media_entities) > 0, false)"
POST_DAY = "(DATE '1970-01-01' + floor(epoch(ts) / 86400)::INTEGER)"

WORDS = "string_split(text, ' ')"
TERMS = r"regexp_extract_all(lower(text), '[^ \t-\r]+')"
TOKENS = f"""
    CASE WHEN coalesce(text, '') = '' THEN ['']
         WHEN regexp_full_match(text, '{WHITESPACE_PATTERN}+') THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(lower(text), '{WHITESPACE_PATTERN}+$', ''), '{WHITESPACE_PATTERN}') END"""


def _floor_us(timestamp: str, interval_us: int) -> str:
    return f"(epoch_us({timestamp}) - (epoch_us({timestamp}) % {interval_us} + {interval_us}) % {interval_us})"


def window_end_ms(timestamp: str = "received_at") -> str:
    """Return SQL for the exclusive end of a timestamp's five-minute window, in epoch milliseconds."""
    return f"({_floor_us(timestamp, 300_000_000)} // 1000 + 300000)"


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"make_timestamp({_floor_us(timestamp, 3_600_000_000)})"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def draw(salt: str) -> str:
    """Return SQL that hashes ``id`` with ``salt`` and seed 1 to a deterministic value in [0, 1)."""
    return f"(('0x' || substr(md5('{salt}:1:' || id), 1, 8))::BIGINT / 4294967296)"


def is_valid_point(point: str) -> str:
    """Return a SQL predicate that checks whether a point's latitude and longitude are in range."""
    return f"({point}.latitude BETWEEN -90 AND 90 AND {point}.longitude BETWEEN -180 AND 180)"


def _quantise_coordinate(degrees: str, limit: int) -> str:
    """Return SQL that maps a coordinate to one of 2^30 bins, subtracting one if rounding crossed a bin edge."""
    estimate = (
        f"least(floor(({degrees} + {limit}) / {2 * limit} * 1073741824), 1073741823)"
    )
    return f"({estimate}::BIGINT - ({degrees} < {estimate} * {2 * limit} / 1073741824 - {limit})::BIGINT)"


def geohash_subquery(length: int, table: str = "posts", point: str = "location") -> str:
    """Return a subquery that selects rows with valid coordinates and adds ``geohash``, ``x`` and ``y``."""
    morton_code = " + ".join(
        f"((east >> {bit}) & 1) * {2 * 4**bit} + ((north >> {bit}) & 1) * {4**bit}"
        for bit in range(30)
    )
    geohash = " || ".join(
        f"'{ALPHABET}'[((code >> {55 - 5 * char_index}) & 31) + 1]"
        for char_index in range(length)
    )
    return f"""(
        SELECT * EXCLUDE (east, north, code), {geohash} AS geohash,
               east >> {30 - (5 * length + 1) // 2} AS x, north >> {30 - 5 * length // 2} AS y
        FROM (SELECT *, {morton_code} AS code
              FROM (SELECT *, {_quantise_coordinate(f"{point}.longitude", 180)} AS east, {_quantise_coordinate(f"{point}.latitude", 90)} AS north
                    FROM {table} WHERE {is_valid_point(point)})))"""


def cell_counts_subquery(length: int, table: str = "posts") -> str:
    """Return a subquery with ``geohash``, ``x``, ``y`` and the row count ``c`` for each non-empty cell."""
    return f"(SELECT geohash, x, y, count(*) AS c FROM {geohash_subquery(length, table)} GROUP BY ALL)"
