"""Simple, unoptimised pure-Python reference implementations that the tests compare the library against."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def geohash(location: dict | None, length: int) -> str | None:
    """Encode a location as a geohash by alternately bisecting the longitude and latitude ranges."""
    if location is None or None in location.values():
        return None
    coordinates = location["longitude"], location["latitude"]
    if not (abs(coordinates[0]) <= 180 and abs(coordinates[1]) <= 90):
        return None
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit_index in range(5 * length):
        midpoint = sum(ranges[bit_index % 2]) / 2
        in_upper_half = coordinates[bit_index % 2] >= midpoint
        ranges[bit_index % 2][0 if in_upper_half else 1] = midpoint
        bits += "01"[in_upper_half]
    return "".join(
        GEOHASH_ALPHABET[int(bits[start : start + 5], 2)]
        for start in range(0, len(bits), 5)
    )


def tokens(text: str | None) -> list[str]:
    if not text:
        return [""]
    parts = re.split("[ \t-\r]", text.lower())
    while parts and not parts[-1]:
        parts.pop()
    return parts


def terms(text: str | None) -> list[str]:
    return [token for token in tokens(text) if token]


def majority_share(labels: list[bool | float]) -> float:
    positive_rate = sum(labels) / len(labels)
    return max(positive_rate, 1 - positive_rate)
