"""Find regions of adjacent dense cells as connected components on the geohash grid.

Nearly all edges fall within a tile of 32,768 cells and are resolved locally, one tile at a time. Edges that
cross tile boundaries form a much smaller graph, whose components are found with joins. No task loads more
than one tile at a time, regardless of grid resolution or data skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.geohash import Grid
from postlens.operators.components import find_connected_components
from postlens.operators.density import grid_counts
from postlens.operators.totals import with_group_totals
from postlens.session import freeze

# Four of a cell's eight neighbours. Adjacency is symmetric, so the other four are covered from the opposite side.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]
# Number of trailing characters dropped from a cell's geohash to get its tile.
_TILE_DEPTH = 3


def _build_adjacency_edges(cells: DataFrame, grid: Grid) -> DataFrame:
    """Return an ``(a, b)`` edge for each pair of adjacent cells. Positions beyond a pole have no match in the join."""
    neighbours = cells.select(
        F.col("geohash").alias("a"), F.inline(grid.shifted(_FORWARD_NEIGHBOUR_OFFSETS))
    )
    return neighbours.join(
        cells.select("x", "y", F.col("geohash").alias("b")), ["x", "y"]
    ).select("a", "b")


def _merge_within_tiles(edges: DataFrame, tile_length: int) -> DataFrame:
    """Return ``(node, parent)`` rows mapping each non-root cell to the smallest cell connected to it in its tile."""

    def find_tile_components(tile: pa.Table) -> pa.Table:
        endpoints = np.concatenate([tile["a"].to_numpy(), tile["b"].to_numpy()]).astype(
            str
        )
        labels, node_indices = np.unique(endpoints, return_inverse=True)
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(labels))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        has_parent = root != np.arange(len(labels))
        return pa.table(
            {"node": labels[has_parent], "parent": labels[root[has_parent]]}
        )

    return edges.groupBy(F.substring("a", 1, tile_length)).applyInArrow(
        find_tile_components, "node string, parent string"
    )


def _relabel(df: DataFrame, label_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", label_col), label_col, "left")
    return joined.withColumn(label_col, F.coalesce("parent", label_col)).drop("parent")


def with_region_id(cells: DataFrame, length: int) -> DataFrame:
    """Add ``region_id``, the smallest geohash in the cell's connected component, to ``(x, y, geohash)`` rows."""
    edges = freeze(_build_adjacency_edges(cells, Grid(length)))
    tile_length = max(length - _TILE_DEPTH, 0)
    is_same_tile = F.substring("a", 1, tile_length) == F.substring("b", 1, tile_length)
    local_roots = freeze(_merge_within_tiles(edges.filter(is_same_tile), tile_length))
    cross_edges = _relabel(
        _relabel(edges.filter(~is_same_tile), "a", local_roots), "b", local_roots
    )
    global_roots = find_connected_components(
        cross_edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        )
    )
    labelled = _relabel(
        cells.withColumn("region_id", F.col("geohash")), "region_id", local_roots
    )
    return _relabel(labelled, "region_id", global_roots)


def hotspot_regions(posts: DataFrame, length: int, min_posts: int = 3) -> DataFrame:
    """Return cells with at least ``min_posts`` posts, along with their region's id, cell count and post count."""
    dense_cells = grid_counts(posts, length).filter(F.col("c") >= min_posts)
    cells = with_region_id(
        freeze(dense_cells.withColumn("geohash", Grid(length).encode())), length
    )
    cells_with_totals = with_group_totals(
        cells,
        "region_id",
        "geohash",
        region_cells=(F.sum, F.lit(1)),
        region_posts=(F.sum, "c"),
    )
    return cells_with_totals.select(
        "geohash", "c", "region_id", "region_cells", "region_posts"
    )
