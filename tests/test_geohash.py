"""Check geohash encoding against a reference bisection implementation, including on and near cell boundaries."""

from __future__ import annotations

import math
import random

import pytest

from postlens.functions.geohash import Grid
from postlens.operators import density
from tests import awkward, plain
from tests.tools import assert_rows_equal, make_df, point, post


def _random_boundary_coordinate(rng: random.Random, limit: int) -> float:
    bits = rng.randint(1, 30)
    boundary = rng.randint(0, 2**bits) * 2 * limit / 2**bits - limit
    return math.nextafter(boundary, rng.choice([-math.inf, boundary, math.inf]))


@pytest.fixture(scope="module")
def points() -> list[dict | None]:
    rng = random.Random(1)
    boundary_points = [
        point(
            _random_boundary_coordinate(rng, 90), _random_boundary_coordinate(rng, 180)
        )
        for _ in range(5_000)
    ]
    uniform_points = [
        point(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(1_000)
    ]
    return (
        boundary_points
        + uniform_points
        + awkward.BOUNDARY_POINTS
        + awkward.INVALID_POINTS
    )


def _make_posts_df(spark, points):
    return make_df(
        spark,
        (post(post_id, location=location) for post_id, location in enumerate(points)),
    )


def test_known_geohashes(spark):
    points_by_geohash = {
        "u4pruydqqvj8": point(57.64911, 10.40744),
        "ezs42e44yx96": point(42.6, -5.6),
        "r3gx2f77bn44": point(-33.8688, 151.2093),
        "s00000000000": point(0.0, 0.0),
        "7zzzzzzzzzzz": point(-1e-20, -1e-20),
        "zzzzzzzzzzzz": point(90.0, 180.0),
        "000000000000": point(-90.0, -180.0),
    }
    assert_rows_equal(
        density.with_geohash(_make_posts_df(spark, points_by_geohash.values())).select(
            "id", "geohash"
        ),
        enumerate(points_by_geohash),
    )


@pytest.mark.parametrize("length", [1, 2, 5, 6, 11, 12])
def test_encoding_matches_reference_bisection(spark, points, length):
    geohashes = density.with_geohash(_make_posts_df(spark, points), length).select(
        "id", "geohash"
    )
    assert_rows_equal(
        geohashes, enumerate(plain.geohash(location, length) for location in points)
    )


@pytest.mark.parametrize("length", [1, 4, 7, 12])
def test_points_are_within_cell_bounds(spark, points, length):
    for row in density.with_bounds(
        density.assign_cells(_make_posts_df(spark, points), length), length
    ).collect():
        assert (
            row.west <= row.location.longitude < row.east
            or row.location.longitude == row.east == 180
        )
        assert (
            row.south <= row.location.latitude < row.north
            or row.location.latitude == row.north == 90
        )


def test_bounds_of_valid_and_invalid_geohashes(spark):
    cells = make_df(
        spark,
        [{"geohash": "ezs42"}, {"geohash": "ezsa2"}, {"geohash": None}],
        "geohash string",
    )
    assert_rows_equal(
        density.with_bounds(cells, 5),
        [
            ("ezs42", -5.625, 42.5830078125, -5.5810546875, 42.626953125),
            ("ezsa2", None, None, None, None),
            (None, None, None, None, None),
        ],
    )


def test_cell_areas_sum_to_earth_surface_area(spark):
    centres = [
        point(-67.5 + 45 * y, -157.5 + 45 * x) for x in range(8) for y in range(4)
    ]
    cells = density.density_by_area(_make_posts_df(spark, centres), 1).collect()
    assert sum(cell.area_km2 for cell in cells) == pytest.approx(4 * math.pi * 6371**2)


@pytest.mark.parametrize("length", [0, 13, -1])
def test_grid_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="1 to 12"):
        Grid(length)
