"""K-means clustering of post locations, using unit vectors to avoid discontinuities at the antimeridian and poles.

Centres are initialised from the best of several runs on a summary with one weighted point per coarse cell, then refined
by Lloyd iterations over all points. One or two passes are usually enough. Spark's KMeans does not accept initial
centres, and its own initialisation ignores weights, so it places centres on outliers while missing dense areas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postlens.functions.geohash import unit_vector
from postlens.operators.density import assign_cells
from postlens.operators.sampling import SEED
from postlens.session import create_small_dataframe

Centre = Sequence[float]

# A centre has converged when it is within this distance (about 6 km) of its cluster mean.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100

# The summary has at most 32^3 = 32,768 rows, regardless of input size.
_SUMMARY_GEOHASH_LENGTH = 3
_N_INIT_RUNS = 8
# Cells that share a corner can have the same mean point. This floor keeps their sampling probability above zero.
_MIN_SQUARED_NORM = 1e-30
_RESULT = "cluster_id int, x double, y double, z double, n_posts bigint, sum_sq double, total_posts bigint"


def _run_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means++ once and return the cost and centres."""
    centres = np.empty((k, 3))
    sq_distances = np.full(len(points), 4.0)
    for i in range(k):
        sampling_weights = weights * sq_distances.clip(min=_MIN_SQUARED_NORM)
        centres[i] = rng.choice(points, p=sampling_weights / sampling_weights.sum())
        sq_distances = np.minimum(
            sq_distances, ((points - centres[i]) ** 2).sum(axis=1)
        )
    for _ in range(MAX_ITERATIONS):
        assignments = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        sizes = np.bincount(assignments, weights, k)[:, None]
        sums = np.stack(
            [np.bincount(assignments, weights * coords, k) for coords in points.T],
            axis=1,
        )
        prev_centres = centres
        centres = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        if np.array_equal(prev_centres, centres):
            break
    return (
        weights @ ((points - centres[assignments]) ** 2).sum(axis=1),
        centres.tolist(),
    )


def _init_centres(points: DataFrame, k: int, seed: int) -> list[Centre]:
    cells = (
        points.groupBy("geohash")
        .agg(*map(F.avg, "xyz"), F.count("*"))
        .drop("geohash")
        .collect()
    )
    if len(cells) <= k:
        return sorted(cell[:3] for cell in cells)
    summary = np.array(sorted(cells))
    rng = np.random.default_rng(seed)
    return min(
        _run_kmeans_plus_plus(summary[:, :3], summary[:, 3], k, rng)
        for _ in range(_N_INIT_RUNS)
    )[1]


def _collect_cluster_stats(points: DataFrame, centres: list[Centre]) -> list[Row]:
    """Collect the size, cost, mean and farthest point of each non-empty cluster."""
    sq_distances_sql = ", ".join(
        " + ".join(
            f"({axis} - {coord!r}D) * ({axis} - {coord!r}D)"
            for axis, coord in zip("xyz", centre, strict=True)
        )
        for centre in centres
    )
    with_distances = points.withColumn(
        "squares", F.expr(f"array({sq_distances_sql})")
    ).withColumn("square", F.array_min("squares"))
    clusters = with_distances.groupBy(
        (F.array_position("squares", F.col("square")) - 1).alias("centre")
    ).agg(
        F.count("*").alias("n_posts"),
        F.sum("square").alias("sum_sq"),
        F.array(*map(F.avg, "xyz")).alias("mean"),
        F.array(*(F.max_by(axis, "square") for axis in "xyz")).alias("farthest"),
        (F.array(*map(F.min, "xyz")) != F.array(*map(F.max, "xyz"))).alias("can_split"),
    )
    return sorted(clusters.collect())


def activity_centres(posts: DataFrame, k: int = 20, seed: int = SEED) -> DataFrame:
    """Return ``k`` cluster centres with their post counts and sums of squared distances.

    Fewer centres are returned only if there are fewer than ``k`` distinct points.
    """
    points = assign_cells(posts, _SUMMARY_GEOHASH_LENGTH).select(
        "geohash", *unit_vector("location")
    )
    centres = _init_centres(points, k, seed)
    if not centres:
        return create_small_dataframe(posts.sparkSession, [], _RESULT)

    for _ in range(MAX_ITERATIONS):
        clusters = _collect_cluster_stats(points, centres)
        # Reinitialise missing or empty clusters at the farthest points of the highest-cost clusters.
        splittable = sorted(
            (c for c in clusters if c.can_split), key=lambda c: c.sum_sq, reverse=True
        )
        new_centres = [cluster.farthest for cluster in splittable[: k - len(clusters)]]
        if not new_centres and all(
            math.dist(centres[c.centre], c.mean) <= TOLERANCE for c in clusters
        ):
            total_posts = sum(cluster.n_posts for cluster in clusters)
            rows = [
                (i, *centres[c.centre], c.n_posts, c.sum_sq, total_posts)
                for i, c in enumerate(clusters)
            ]
            return create_small_dataframe(posts.sparkSession, rows, _RESULT)
        centres = [cluster.mean for cluster in clusters] + new_centres
    raise RuntimeError(f"the centres did not settle in {MAX_ITERATIONS} passes")
