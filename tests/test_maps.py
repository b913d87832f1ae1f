"""Tests for GeoJSON exports, validated with the standard JSON parser, and for grouping dense cells into regions."""

from __future__ import annotations

import json
import random

import pytest

from postlens import schemas
from postlens.functions.geohash import Grid
from postlens.jobs import maps
from postlens.operators import hotspots
from postlens.sources import tables
from postlens.sources.maps import read_tiles
from tests.tools import (
    assert_rows_equal,
    make_df,
    point,
    post,
    settings,
    get_fixture_dir,
    write_parquet,
)

NORTH = point(55.9533, -3.1883)
SOUTH = point(51.5074, -0.1278)
WEST = point(40.7128, -74.006)


def write_test_corpus(tmp_path, *locations) -> str:
    return write_parquet(
        tmp_path / "corpus.parquet",
        (post(1, location=location) for location in locations),
        schemas.POST,
    )


def get_feature_post_count(feature: dict) -> int:
    return int(feature["properties"]["description"].rsplit(" ", 1)[1])


def test_export_map_overwrites_file_with_indented_geojson(spark, tmp_path):
    output = tmp_path / "map.geojson"
    output.write_text("an earlier map " * 1_000)
    maps.export_map(
        spark,
        write_test_corpus(tmp_path, SOUTH, NORTH, NORTH, WEST, None),
        3,
        str(output),
    )
    document = json.loads(output.read_text())
    assert document["type"] == "FeatureCollection"
    assert [feature["id"] for feature in document["features"]] == ["gcv", "dr5", "gcp"]
    ring = [
        [-4.21875, 56.25],
        [-2.8125, 56.25],
        [-2.8125, 54.84375],
        [-4.21875, 54.84375],
        [-4.21875, 56.25],
    ]
    assert document["features"][0] == {
        "type": "Feature",
        "id": "gcv",
        "geometry": {"type": "Polygon", "coordinates": [ring]},
        "properties": {
            "title": "gcv",
            "description": "geohash: gcv, tweets: 2",
            "stroke-opacity": 0.5,
            "fill": "#ff0000",
            "fill-opacity": 1.0,
        },
    }
    assert '\n    {\n      "type" : "Feature",\n' in output.read_text()


def test_export_map_supports_counterclockwise_winding(spark, tmp_path):
    maps.export_map(
        spark,
        write_test_corpus(tmp_path, point(1.0, 1.0)),
        1,
        str(tmp_path / "map"),
        clockwise=False,
    )
    (feature,) = json.loads((tmp_path / "map").read_text())["features"]
    assert feature["geometry"]["coordinates"] == [
        [[0, 45], [0, 0], [45, 0], [45, 45], [0, 45]]
    ]


def test_export_map_without_locations_writes_empty_feature_collection(spark, tmp_path):
    maps.export_map(spark, write_test_corpus(tmp_path, None), 3, str(tmp_path / "map"))
    assert json.loads((tmp_path / "map").read_text()) == {
        "type": "FeatureCollection",
        "features": [],
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_export_map_preserves_feature_order_across_partitions(spark, tmp_path):
    cells = maps.export_map(
        spark,
        tables.path(get_fixture_dir("sf0.001"), "posts"),
        7,
        str(tmp_path / "map"),
    )
    sort_keys = [
        (-get_feature_post_count(feature), feature["id"])
        for feature in json.loads((tmp_path / "map").read_text())["features"]
    ]
    assert sort_keys == sorted((-cell.c, cell.geohash) for cell in cells.collect())


def test_export_tiles_writes_one_document_per_tile_and_removes_stale_tiles(
    spark, tmp_path
):
    tiles_dir = tmp_path / "tiles"
    maps.export_tiles(
        spark, write_test_corpus(tmp_path, point(1.0, 1.0)), 6, 2, str(tiles_dir)
    )
    maps.export_tiles(
        spark,
        write_test_corpus(tmp_path, SOUTH, NORTH, NORTH, WEST),
        6,
        2,
        str(tiles_dir),
    )
    tiles = [
        (path.parent.name, json.loads(path.read_text()))
        for path in sorted(tiles_dir.glob("*/part-*"))
    ]
    opacities = [
        (name, [f["properties"]["fill-opacity"] for f in tile["features"]])
        for name, tile in tiles
    ]
    assert opacities == [("tile=dr", [0.5]), ("tile=gc", [1.0, 0.5])]


def test_read_tiles_preserves_feature_order_across_file_splits(spark, tmp_path):
    maps.export_tiles(
        spark, tables.path(get_fixture_dir("sf0.001"), "posts"), 5, 1, str(tmp_path)
    )
    expected = [
        (feature["id"], feature_no)
        for path in tmp_path.glob("*/part-*")
        for feature_no, feature in enumerate(
            json.loads(path.read_text())["features"], start=1
        )
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_rows_equal(
            read_tiles(spark, str(tmp_path)).select("geohash", "feature_no"), expected
        )


def test_export_tiles_rejects_tiles_too_large_for_one_task(spark, tmp_path):
    with pytest.raises(ValueError, match="at most 4 characters shorter"):
        maps.export_tiles(
            spark, write_test_corpus(tmp_path, NORTH), 9, 2, str(tmp_path / "tiles")
        )


def flood_fill(geohashes: dict[tuple[int, int], str], n_columns: int) -> dict[str, str]:
    region_ids = {}
    for start in sorted(geohashes, key=geohashes.get):
        frontier = [start]
        while frontier:
            x, y = frontier.pop()
            if (x, y) in geohashes and geohashes[x, y] not in region_ids:
                region_ids[geohashes[x, y]] = geohashes[start]
                frontier += [
                    ((x + dx) % n_columns, y + dy)
                    for dx in (-1, 0, 1)
                    for dy in (-1, 0, 1)
                ]
    return region_ids


@pytest.mark.parametrize("length", [2, 5, 6])
def test_regions_match_reference_flood_fill(spark, length):
    grid, rng = Grid(length), random.Random(length)
    n_columns, n_rows = 2**grid.x_bits, 2**grid.y_bits
    zigzag_positions = {(x, n_rows // 4 - x % 2) for x in range(n_columns) if x != 20}
    antimeridian_positions = {
        (rng.randint(-12, 12) % n_columns, n_rows // 2 + rng.randint(-5, 5))
        for _ in range(110)
    }
    polar_positions = {(x, y) for x in (0, n_columns // 2) for y in (0, n_rows - 1)}
    positions = zigzag_positions | antimeridian_positions | polar_positions
    cells = make_df(
        spark, ({"x": x, "y": y} for x, y in positions), "x int, y int"
    ).withColumn("geohash", grid.encode())
    regions = hotspots.with_region_id(cells, length).collect()
    assert len(regions) == len(positions)
    expected = flood_fill(
        {(cell.x, cell.y): cell.geohash for cell in regions}, n_columns
    )
    assert {cell.geohash: cell.region_id for cell in regions} == expected
