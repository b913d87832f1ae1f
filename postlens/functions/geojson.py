"""GeoJSON values as nested columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Description and style properties for cells on the density map.
DESCRIPTION_FORMAT = "geohash: %s, tweets: %d"
STROKE_OPACITY = 0.5
FILL = "#ff0000"


def box_ring(
    west: str, south: str, east: str, north: str, clockwise: bool = True
) -> Column:
    """Build a closed ring of ``[longitude, latitude]`` positions, starting at the north-west corner.

    Pass ``clockwise=False`` for viewers that require the RFC 7946 winding order.
    """
    corners = [
        (west, north),
        (east, north),
        (east, south),
        (west, south),
        (west, north),
    ]
    return F.array(
        *(F.array(*corner) for corner in (corners if clockwise else reversed(corners)))
    )


def cell_feature(
    geohash_col: str, count_col: str, opacity_col: str, ring: Column
) -> Column:
    """Build a polygon Feature for one cell, with its fill opacity taken from ``opacity_col``."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.col(geohash_col).alias("id"),
        F.struct(
            F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")
        ).alias("geometry"),
        F.struct(
            F.col(geohash_col).alias("title"),
            F.format_string(DESCRIPTION_FORMAT, geohash_col, count_col).alias(
                "description"
            ),
            F.lit(STROKE_OPACITY).alias("stroke-opacity"),
            F.lit(FILL).alias("fill"),
            F.col(opacity_col).alias("fill-opacity"),
        ).alias("properties"),
    )
