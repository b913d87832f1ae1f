"""Post counts per geohash cell and the density maps derived from them.

Posts are grouped by integer grid position, with partial aggregation handling skew from dense cells. Geohashes are
encoded only for occupied cells. Posts without valid coordinates are excluded from counts and totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import clock, geojson
from postlens.functions.geohash import MAX_LENGTH, Grid, area_km2, is_valid_point
from postlens.operators.ordering import with_rank
from postlens.operators.totals import global_aggregate, with_group_totals
from postlens.session import freeze

BOUNDS_COLUMNS = ("west", "south", "east", "north")

_NEIGHBOURHOOD_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
_LENGTHS_PER_SCAN = 4


def density_sort_order() -> list[Column]:
    """Return the sort order used by all density maps: count descending, then geohash."""
    return [F.desc("c"), F.asc("geohash")]


def with_geohash(
    df: DataFrame, length: int = MAX_LENGTH, point_col: str = "location"
) -> DataFrame:
    """Add a ``geohash`` column, which is null for missing or invalid coordinates."""
    grid = Grid(length)
    is_valid = is_valid_point(point_col)
    indexed = df.withColumns(
        {
            f"_{axis}": F.when(is_valid, index)
            for axis, index in grid.position(point_col).items()
        }
    )
    return indexed.withColumn(
        "geohash", F.when(is_valid, grid.encode("_x", "_y"))
    ).drop("_x", "_y")


def assign_cells(df: DataFrame, length: int, point_col: str = "location") -> DataFrame:
    """Filter to rows with valid coordinates and add their cell's ``x``, ``y`` and ``geohash``."""
    grid = Grid(length)
    return (
        df.filter(is_valid_point(point_col))
        .withColumns(grid.position(point_col))
        .withColumn("geohash", grid.encode())
    )


def grid_counts(posts: DataFrame, length: int, *group_cols: str) -> DataFrame:
    """Count posts per group and occupied grid position, returning ``(*group_cols, x, y, c)``."""
    return (
        assign_cells(posts, length)
        .groupBy(*group_cols, "x", "y")
        .agg(F.count("*").alias("c"))
    )


def cell_counts(posts: DataFrame, length: int, *group_cols: str) -> DataFrame:
    """Count posts per group and occupied cell, returning ``(*group_cols, geohash, c)``."""
    return grid_counts(posts, length, *group_cols).select(
        *group_cols, Grid(length).encode().alias("geohash"), "c"
    )


def with_shares(cells: DataFrame) -> DataFrame:
    """Add ``p``, the cell's percentage of all posts, and ``p_scaled``, which is 1 for the densest cell."""
    total = global_aggregate(cells, F.sum("c"))
    max_count = global_aggregate(cells, F.max("c"))
    return cells.withColumns(
        {"p": 100 * F.col("c") / total, "p_scaled": F.col("c") / max_count}
    )


def ranked_density(posts: DataFrame, length: int) -> DataFrame:
    """Return each occupied cell with its count, shares and ``rank``, where rank 1 is the densest."""
    return with_rank(with_shares(cell_counts(posts, length)), density_sort_order())


def with_bounds(cells: DataFrame, length: int) -> DataFrame:
    """Add the ``west``, ``south``, ``east`` and ``north`` bounds. All geohashes must have the given length."""
    grid = Grid(length)
    indexed = cells.withColumns(
        {f"_{axis}": index for axis, index in grid.decode().items()}
    )
    return indexed.withColumns(grid.edges("_x", "_y")).drop("_x", "_y")


def density_by_area(posts: DataFrame, length: int) -> DataFrame:
    """Return occupied cells with their bounds and posts per square kilometre, comparable across latitudes."""
    cells = with_bounds(cell_counts(posts, length), length).withColumn(
        "area_km2", area_km2(*BOUNDS_COLUMNS)
    )
    return cells.withColumn("posts_per_km2", F.col("c") / F.col("area_km2"))


def with_feature(cells: DataFrame, length: int, clockwise: bool = True) -> DataFrame:
    """Add a GeoJSON ``feature`` to cells that already have shares. The densest cell is fully opaque."""
    feature = geojson.cell_feature(
        "geohash", "c", "p_scaled", geojson.box_ring(*BOUNDS_COLUMNS, clockwise)
    )
    return with_bounds(cells, length).select(*cells.columns, feature.alias("feature"))


def with_ancestors(cells: DataFrame, lengths: range) -> DataFrame:
    """Explode each row into one row per length, with ``geohash`` truncated to that ``hash_length``."""
    levels = cells.withColumn("hash_length", F.explode(F.lit(list(lengths))))
    return levels.withColumn("geohash", F.substring("geohash", 1, "hash_length"))


def level_counts(posts: DataFrame, lengths: range) -> DataFrame:
    """Return ``(geohash, hash_length, c)`` for each length, rolled up from the finest cells in one scan."""
    levels = with_ancestors(cell_counts(posts, max(lengths)), lengths)
    return levels.groupBy("geohash", "hash_length").agg(F.sum("c").alias("c"))


def _parent_geohash() -> Column:
    return F.nullif(F.substring("geohash", 1, F.col("hash_length") - 1), F.lit(""))


def pyramid(posts: DataFrame, max_length: int) -> DataFrame:
    """Build a density map at every length up to ``max_length``, linking each cell to its ``parent``."""
    cells = level_counts(posts, range(1, max_length + 1))
    # Safe to broadcast: at most twelve rows, one per length.
    level_totals = cells.groupBy("hash_length").agg(
        F.sum("c").alias("total"), F.max("c").alias("largest")
    )
    return cells.join(F.broadcast(level_totals), "hash_length").select(
        "geohash",
        "hash_length",
        _parent_geohash().alias("parent"),
        "c",
        (100 * F.col("c") / F.col("total")).alias("p"),
        (F.col("c") / F.col("largest")).alias("p_scaled"),
    )


def daily_frames(posts: DataFrame, length: int) -> DataFrame:
    """Build one density map per UTC day, with each cell's change from the previous calendar day."""
    dated_posts = posts.filter(F.col("ts").isNotNull()).withColumn(
        "post_day", clock.utc_day("ts")
    )
    cells = freeze(cell_counts(dated_posts, length, "post_day"))
    cells_with_totals = with_group_totals(
        cells, "post_day", "geohash", total=(F.sum, "c"), largest=(F.max, "c")
    )
    return cells_with_totals.select(
        "post_day",
        "geohash",
        "c",
        (100 * F.col("c") / F.col("total")).alias("p"),
        (F.col("c") / F.col("largest")).alias("p_scaled"),
        (F.col("c") - clock.previous_day_count("c", of="geohash")).alias("c_change"),
    )


def smoothed_density(posts: DataFrame, length: int) -> DataFrame:
    """Average each cell's count over its 3x3 neighbourhood (six cells next to a pole).

    Each occupied cell's count is exploded to its neighbourhood, so adjacent empty cells appear without a join.
    """
    grid = Grid(length)
    exploded = grid_counts(posts, length).select(
        "c", F.posexplode(grid.shifted(_NEIGHBOURHOOD_OFFSETS)).alias("step", "to")
    )
    centre_count = F.when(
        F.col("step") == _NEIGHBOURHOOD_OFFSETS.index((0, 0)), F.col("c")
    ).otherwise(0)
    blocks = (
        exploded.filter(grid.has_row("to.y"))
        .groupBy("to.x", "to.y")
        .agg(F.sum(centre_count).alias("c"), F.sum("c").alias("block_c"))
        .withColumn(
            "smoothed", F.col("block_c") / F.when(grid.touches_pole(), 6).otherwise(9)
        )
    )
    scaled = F.col("smoothed") / global_aggregate(blocks, F.max("smoothed"))
    return blocks.select(
        grid.encode().alias("geohash"),
        "c",
        "block_c",
        "smoothed",
        scaled.alias("smoothed_scaled"),
    )


def adaptive_cells(posts: DataFrame, n_parts: int = 200) -> DataFrame:
    """Build a mixed-resolution grid by splitting cells with more than ``1 / n_parts`` of all posts into their children.

    Counting every point at all twelve lengths would shuffle many times the input size. Instead, each scan counts
    four more lengths, and only within cells still above the threshold. Fewer than ``n_parts`` cells per
    length can exceed it, which bounds the broadcast size regardless of table size.
    """
    cells = freeze(level_counts(posts, range(1, _LENGTHS_PER_SCAN + 1)))
    total = cells.filter(F.col("hash_length") == 1).agg(F.sum("c")).first()[0] or 0
    needs_split = (F.col("c") * n_parts > total) & (F.col("hash_length") < MAX_LENGTH)

    for length in range(_LENGTHS_PER_SCAN, MAX_LENGTH, _LENGTHS_PER_SCAN):
        cells_to_split = cells.filter(needs_split & (F.col("hash_length") == length))
        matched_posts = assign_cells(posts, length).join(
            F.broadcast(cells_to_split), "geohash", "left_semi"
        )
        next_lengths = range(length + 1, length + _LENGTHS_PER_SCAN + 1)
        cells = cells.unionByName(freeze(level_counts(matched_posts, next_lengths)))

    split_cells = cells.filter(needs_split).select(F.col("geohash").alias("split_cell"))
    return (
        cells.filter(~needs_split)
        .join(
            F.broadcast(split_cells), _parent_geohash() == F.col("split_cell"), "left"
        )
        .filter(F.col("split_cell").isNotNull() | (F.col("hash_length") == 1))
        .select("geohash", "hash_length", "c", (100 * F.col("c") / total).alias("p"))
    )
