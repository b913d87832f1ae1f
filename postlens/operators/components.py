"""Connected components of a graph of any size, by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.lookups import lookup
from postlens.session import freeze


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, "parent", salt="node", how="left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    joined = lookup(edges, _min_parents(edges), "node", salt="parent")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("n_parents"), F.count("*").alias("n_edges")
    )
    return degrees.filter("n_parents > 0 AND n_edges > 1").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` rows mapping each non-root node to its component's root (the minimum node).

    ``edges`` must have the same columns, with ``parent <= node`` in every row.
    """
    edges = freeze(edges.filter("parent < node").select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = freeze(_small_star(freeze(_large_star(edges))))
    return edges
