"""Check that activity centres converge to a k-means fixed point over all points."""

from __future__ import annotations

import numpy as np
import pytest

from postlens.models.centres import activity_centres
from postlens.plans.maps import cluster_post_locations
from tests import plain
from tests.tools import make_df, point, post, get_fixture_dir


def to_unit_vectors(posts: list[dict]) -> np.ndarray:
    valid_coordinates = [
        list(row["location"].values())
        for row in posts
        if plain.geohash(row["location"], 1)
    ]
    latitude, longitude = np.radians(valid_coordinates).T
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


def assert_converged(rows: list, points: np.ndarray, n_centres: int) -> None:
    assert [row.cluster_id for row in rows] == list(range(n_centres))
    centres = np.array([row[1:4] for row in rows])
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    for row in rows:
        cluster_mask = squared_distances.argmin(axis=1) == row.cluster_id
        assert (row.n_posts, row.total_posts) == (cluster_mask.sum(), len(points))
        assert row.sum_sq == pytest.approx(
            squared_distances[cluster_mask, row.cluster_id].sum()
        )
        assert (
            np.linalg.norm(points[cluster_mask].mean(axis=0) - centres[row.cluster_id])
            < 0.01
        )


def test_twenty_centres_explain_nearly_all_variance(spark):
    points = to_unit_vectors(plain.read(get_fixture_dir("sf0.01"), "posts"))
    rows = sorted(cluster_post_locations(spark, get_fixture_dir("sf0.01")).collect())
    assert_converged(rows, points, 20)
    assert (
        sum(row.sum_sq for row in rows)
        < 0.02 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_clustering_converges_on_edge_case_points(spark, awkward_dir):
    rows = sorted(cluster_post_locations(spark, awkward_dir).collect())
    assert_converged(rows, to_unit_vectors(plain.read(awkward_dir, "posts")), 20)


@pytest.mark.parametrize(
    ("n_places", "n_centres"), [(1, 1), (7, 7), (20, 20), (50, 20)]
)
def test_nearby_distinct_locations_get_one_centre_each_up_to_k(
    spark, n_places, n_centres
):
    posts = [post(1, location=point(10 + i / 1_000, 20.0)) for i in range(n_places)] * 3
    assert_converged(
        sorted(activity_centres(make_df(spark, posts)).collect()),
        to_unit_vectors(posts),
        n_centres,
    )
