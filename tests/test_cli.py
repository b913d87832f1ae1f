"""End-to-end CLI tests, from raw feed ingestion to map exports and models."""

from __future__ import annotations

import json

import pytest

from postlens import cli, schemas
from postlens.sources import tables
from tests import plain
from tests.tools import point, status, get_fixture_dir, nth_window_end, write_parquet


@pytest.fixture
def run(capsys):
    def run_and_capture(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_and_capture


def table(name: str) -> str:
    return tables.path(get_fixture_dir("sf0.001"), name)


def test_individual_commands_match_feed_to_map_pipeline(run, tmp_path):
    parsed, archive, corpus = (
        tmp_path / name for name in ("parsed", "archive", "corpus")
    )
    run("parse-feed", table("feed_lines"), parsed, "--drain")
    assert "window_end_ms" in run(
        "ingest", parsed / "statuses", archive, "--drain", "--preview"
    )
    run("backfill", parsed / "statuses", archive)
    count_line = run("summarise", archive).splitlines()[0]
    assert count_line.startswith("n_posts: ")
    assert run("consolidate", archive, corpus).splitlines()[0] == count_line
    assert run("merge", archive, corpus) == "n_added: 0\n"
    run("map", corpus, 3, tmp_path / "map.geojson")
    for _ in range(2):
        run("feed-to-map", table("feed_lines"), 3, tmp_path / "chain")
        assert (tmp_path / "chain/density.geojson").read_text() == (
            tmp_path / "map.geojson"
        ).read_text()
    assert json.loads((tmp_path / "map.geojson").read_text())["features"]


def test_map_writes_tile_partitions(run, tmp_path):
    run("map", table("posts"), 3, tmp_path, "--tile-length", 1)
    assert list(tmp_path.glob("tile=*/part-*"))


def test_map_rejects_invalid_geohash_length(run, tmp_path):
    with pytest.raises(SystemExit):
        run("map", table("posts"), 13, tmp_path / "map")


def test_explore_and_sql_print_results(run):
    stdout = run("explore", table("posts"))
    assert all(
        f"{section}:" in stdout
        for section in ("schema", "first_rows", "row_count", "statistics", "top_words")
    )
    n_posts = len(plain.read(get_fixture_dir("sf0.001"), "posts"))
    assert str(n_posts) in run("sql", table("posts"), "SELECT count(*) FROM posts")


def test_ingest_preview_shows_every_backlog_window(run, tmp_path):
    backlog = [status(i, 15 * i, geo_location=point(1.0, 1.0)) for i in range(1_200)]
    input_path = write_parquet(tmp_path / "statuses.parquet", backlog, schemas.STATUS)
    stdout = run("ingest", input_path, tmp_path / "archive", "--drain", "--preview")
    assert [stdout.count(str(nth_window_end(i))) for i in range(1, 61)] == [20] * 60


def test_sql_groups_by_geohash_of_given_length(run):
    cell = next(
        filter(
            None,
            (
                plain.geohash(row["location"], 5)
                for row in plain.read(get_fixture_dir("sf0.001"), "posts")
            ),
        )
    )
    statement = f"SELECT geohash, count(*) FROM posts WHERE geohash LIKE '{cell[:4]}%' GROUP BY geohash"
    assert f"|{cell} " in run("sql", table("posts"), statement, "--length", 5)


def test_trained_tree_works_with_scoring_commands(run, spark, tmp_path):
    model_path = tmp_path / "model"
    stdout = run("train-tree", table("posts"), 0.5, model_path)
    sections = (
        "class_balance",
        "test_error",
        "right predictions",
        "wrong predictions",
        "If (",
    )
    assert all(section in stdout for section in sections)
    assert "test_error" in run(
        "classify-live", model_path, table("statuses"), tmp_path / "accuracy", "--drain"
    )
    assert "true" in run(
        "sql",
        table("posts"),
        "SELECT bool_or(label = prediction) FROM predictions",
        "--model",
        model_path,
    )
    run("score-live", model_path, table("statuses"), tmp_path / "live", "--drain")
    run("score-archive", model_path, table("archived_posts"), tmp_path / "scored")
    for output, source in (("live", "statuses"), ("scored", "archived_posts")):
        assert spark.read.parquet(str(tmp_path / output)).count() == len(
            plain.read(get_fixture_dir("sf0.001"), source)
        )


def test_empty_sample_does_not_overwrite_saved_model(run, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(ValueError, match="no posts"):
        run("train-tree", table("posts"), 0, tmp_path)
    assert (tmp_path / "earlier").exists()


@pytest.mark.parametrize(
    ("command", "options"), [("train-tree", []), ("map", ["--tile-length", 1])]
)
def test_directory_with_unrelated_files_is_not_overwritten(
    run, tmp_path, command, options
):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="not replaced"):
        run(command, table("posts"), 1, tmp_path, *options)
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("command", ["train-logistic", "train-tree-on-shared-vectors"])
def test_training_commands_report_test_error(run, command):
    assert "test_error" in run(command, table("posts"))


def test_streaming_commands_print_metrics(run, tmp_path):
    assert "n_geotagged" in run(
        "watch", "window-counts", table("statuses"), tmp_path / "counts", "--drain"
    )
    assert "unknown_rate" in run(
        "watch-vocabulary",
        table("statuses"),
        table("posts"),
        tmp_path / "tokens",
        "--drain",
    )
    assert "model_version" in run(
        "score-and-retrain",
        table("statuses"),
        table("posts"),
        tmp_path / "live",
        "--drain",
    )


def test_catalog_query_prints_or_writes_result(run, spark, tmp_path):
    assert "indexed_label" in run("query", "class_balance", get_fixture_dir("sf0.001"))
    run(
        "query",
        "class_balance",
        get_fixture_dir("sf0.001"),
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
