"""Exact k-nearest-neighbour search by cosine similarity for low-dimensional vectors, without a cross join.

On the unit sphere the highest cosine similarity is the shortest distance, so this is a two-step spatial search.

1. Sort the points along a Z-order curve. The ``k``-th closest of a point's neighbours on that curve gives a
   search radius that must contain its true ``k`` nearest neighbours.
2. Assign each point the grid level whose cells are just wider than its search ball, and join it to the few cells
   that the ball overlaps. Points in dense regions use finer grids, so the number of candidates per point stays
   small however skewed the distribution is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ordering import (
    repartition_by_slice,
    with_range_slice,
    top_k_per_group,
)
from postlens.session import freeze

_Z_ORDER_BITS = 20
_FINEST_LEVEL = 40
_DIAMETER = 2.0
# Tolerance so that floating-point error does not drop a neighbour that lies exactly on the radius.
_EPSILON = 1e-13


def _distance_sql(left_col: str, right_col: str, n_dims: int) -> str:
    return f"sqrt({' + '.join(f'pow({left_col}[{axis}] - {right_col}[{axis}], 2)' for axis in range(n_dims))})"


def _normalise(vector_col: str, n_dims: int) -> Column:
    norm = (
        f"sqrt({' + '.join(f'pow({vector_col}[{axis}], 2)' for axis in range(n_dims))})"
    )
    return F.array(
        *(F.expr(f"{vector_col}[{axis}] / {norm}") for axis in range(n_dims))
    )


def _z_order_key(point_col: str, n_dims: int) -> Column:
    """Interleave the bits of all coordinates. Parsing binary digits in base ``2^n_dims`` spaces the bits apart."""
    bits = min(_Z_ORDER_BITS, 62 // n_dims - 1)
    quantised = (
        f"floor(({point_col}[{axis}] + 1) * {2 ** (bits - 1)})"
        for axis in range(n_dims)
    )
    dilated = (
        f"bigint(conv(bin({coord}), {2**n_dims}, 10)) * {2**axis}"
        for axis, coord in enumerate(quantised)
    )
    return F.expr(" + ".join(dilated))


def _with_radius(points: DataFrame, k: int, n_dims: int) -> DataFrame:
    """Add a search ``radius`` that contains at least ``k`` other points, and the grid ``level`` to search."""
    sort_cols = ["position", "point", "key"]
    window = Window.partitionBy("_slice").orderBy(*sort_cols).rowsBetween(-2 * k, 2 * k)
    z_ordered = repartition_by_slice(
        with_range_slice(
            points.withColumn("position", _z_order_key("point", n_dims)), sort_cols
        )
    )
    # The window includes the point itself, so its k-th neighbour is at index k.
    distances = F.array_sort(
        F.expr(f"transform(nearby, other -> {_distance_sql('point', 'other', n_dims)})")
    )
    radius = F.coalesce(F.get(distances, k), F.lit(_DIAMETER)) + _EPSILON
    return (
        z_ordered.withColumn("nearby", F.collect_list("point").over(window))
        .select(*points.columns, radius.alias("radius"))
        .withColumn(
            "level",
            F.least(F.floor(-F.log2(2 * F.col("radius"))), F.lit(_FINEST_LEVEL)),
        )
    )


def _find_candidates(query_points: DataFrame, k: int, n_dims: int) -> DataFrame:
    """Join each query point to every ``other`` point in the grid cells that its search ball overlaps."""
    cell_cols = [f"cell_{axis}" for axis in range(n_dims)]
    query_cells = query_points
    for axis, name in enumerate(cell_cols):
        first, last = (
            f"floor((point[{axis}] {sign} radius) * pow(2, level))" for sign in "-+"
        )
        query_cells = query_cells.withColumn(
            name, F.explode(F.expr(f"sequence({first}, {last})"))
        )

    # Identical points share a cell at every level. Ties go to the smaller key, so only the first k + 1 can be selected.
    eligible = top_k_per_group(query_points, "point", ["key"], k + 1).selectExpr(
        "key AS other_key", "point AS other"
    )
    levels = [level for (level,) in query_points.select("level").distinct().collect()]
    grid_index = eligible.withColumn(
        "level", F.explode(F.lit(levels).cast("array<bigint>"))
    ).withColumns(
        {
            name: F.expr(f"floor(other[{axis}] * pow(2, level))")
            for axis, name in enumerate(cell_cols)
        }
    )
    return query_cells.join(grid_index, ["level", *cell_cols]).filter(
        F.col("key") != F.col("other_key")
    )


def with_nearest(df: DataFrame, key_col: str, n_dims: int, k: int = 5) -> DataFrame:
    """Add ``nearest``, the keys of the ``k`` other rows with the most similar ``vector``, and their ``cosines``.

    ``key_col`` must be unique, and the vectors must be non-zero with ``n_dims`` (at most five) components.
    """
    df = freeze(df)
    points = df.select(
        F.col(key_col).alias("key"), _normalise("vector", n_dims).alias("point")
    )
    query_points = freeze(_with_radius(points, k, n_dims))
    distances = (
        _find_candidates(query_points, k, n_dims)
        .withColumn("distance", F.expr(_distance_sql("point", "other", n_dims)))
        .filter(F.col("distance") <= F.col("radius"))
        .select("key", "other_key", "distance")
    )
    top_k = top_k_per_group(distances, "key", ["distance", "other_key"], k)
    entry = F.struct(
        "rank", "other_key", (1 - F.pow("distance", 2) / 2).alias("cosine")
    )
    neighbours = top_k.groupBy(F.col("key").alias(key_col)).agg(
        F.sort_array(F.collect_list(entry)).alias("found")
    )
    return df.join(neighbours, key_col, "left").select(
        *df.columns,
        F.coalesce("found.other_key", F.array()).alias("nearest"),
        F.coalesce("found.cosine", F.array()).alias("cosines"),
    )
