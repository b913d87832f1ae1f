"""Tests for reading and writing the window-partitioned archive and the corpus."""

from __future__ import annotations

from pathlib import Path

import pytest

from postlens import schemas
from postlens.jobs import archive as jobs
from postlens.sources.archive import read_archive
from postlens.sources.corpus import read_corpus
from postlens.sources.folders import cluster_by_partition
from tests.tools import (
    assert_rows_equal,
    timestamp_at,
    point,
    post,
    status,
    nth_window_end,
    write_parquet,
)

UNDATED_POST_SCHEMA = schemas.POST.removesuffix(", ts timestamp")
LEGACY_POST_SCHEMA = (
    f"user bigint, id bigint, text string, location {schemas.POINT}, hasMedia boolean"
)


def add_new_folders(root: Path) -> None:
    write_parquet(
        root / f"window_end_ms={nth_window_end(3)}/part-0.parquet",
        [post(3, ts=timestamp_at(601))] * 2,
        schemas.POST,
    )
    write_parquet(
        root / f"window_end_ms={nth_window_end(4)}/part-0.parquet",
        [post(4, None), post(1, "again")],
        schemas.POST,
    )


def add_old_folders(root: Path) -> None:
    write_parquet(
        root / f"{nth_window_end(1)}.parquet/part-0.parquet",
        [post(1, "first")],
        UNDATED_POST_SCHEMA,
    )
    write_parquet(
        root / f"{nth_window_end(2)}.parquet/part-0.parquet",
        [{"user": 9, "id": 2, "hasMedia": True}],
        LEGACY_POST_SCHEMA,
    )


@pytest.fixture
def archive(tmp_path) -> Path:
    # The root is named like a legacy window directory; the reader must not treat it as one.
    root = tmp_path / "123.parquet"
    add_new_folders(root)
    add_old_folders(root)
    return root


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_failed_consolidation_preserves_existing_corpus(spark, archive, tmp_path):
    corpus_dir = tmp_path / "corpus"
    jobs.consolidate(spark, str(archive), str(corpus_dir))
    files_before = snapshot_files(corpus_dir)
    # Deliberately corrupted for the test.
    (archive / f"window_end_ms={nth_window_end(4)}/part-1.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Exception, match="part-1.parquet"):
        jobs.consolidate(spark, str(archive), str(corpus_dir))
    assert (
        snapshot_files(corpus_dir) == files_before
        and read_corpus(spark, str(corpus_dir)).count() == 6
    )


def test_read_archive_unifies_legacy_and_current_layouts_and_schemas(spark, archive):
    assert_rows_equal(
        read_archive(spark, str(archive)).drop("location"),
        [
            (1, 1, "first", False, None, nth_window_end(1), "old"),
            (2, 9, None, True, None, nth_window_end(2), "old"),
            (3, 1, "", False, timestamp_at(601), nth_window_end(3), "new"),
            (3, 1, "", False, timestamp_at(601), nth_window_end(3), "new"),
            (4, 1, None, False, None, nth_window_end(4), "new"),
            (1, 1, "again", False, None, nth_window_end(4), "new"),
        ],
    )


@pytest.mark.parametrize(
    ("fill", "n_rows"),
    [(add_old_folders, 2), (add_new_folders, 4), (lambda root: None, 0)],
)
def test_either_layout_may_be_missing(spark, tmp_path, fill, n_rows):
    fill(tmp_path)
    assert len(read_archive(spark, str(tmp_path)).collect()) == n_rows


def test_numbered_files_in_compacted_archive_are_not_parsed_as_windows(spark, tmp_path):
    write_parquet(
        tmp_path / "0.parquet",
        [post(1, window_end_ms=nth_window_end(5))],
        schemas.ARCHIVED_POST,
    )
    assert_rows_equal(
        read_archive(spark, str(tmp_path)).select("window_end_ms"),
        [(nth_window_end(5),)],
    )


def test_window_filter_prunes_partitions(spark, archive):
    # Deliberately corrupted for the test: reading this file would fail.
    (archive / f"window_end_ms={nth_window_end(3)}/part-0.parquet").write_text(
        "not Parquet"
    )
    assert (
        read_archive(spark, str(archive))
        .filter(f"window_end_ms = {nth_window_end(4)}")
        .count()
        == 2
    )


def test_summary_covers_all_partitions(spark, archive):
    assert jobs.summarise(spark, str(archive)).first().n_posts == 6


def test_consolidation_overwrites_corpus_and_preserves_archive(
    spark, archive, tmp_path
):
    corpus_dir = tmp_path / "corpus"
    files_before = snapshot_files(archive)
    write_parquet(corpus_dir / "stale.parquet", [post(99)], schemas.POST)
    report = jobs.consolidate(spark, str(archive), str(corpus_dir), max_files=2)
    assert report.n_posts == 6
    assert "has_media: boolean" in report.schema
    assert len(list(corpus_dir.glob("*.parquet"))) <= 2
    assert_rows_equal(
        spark.read.parquet(str(corpus_dir)),
        read_archive(spark, str(archive)).select(*schemas.POST_COLUMNS),
    )
    assert snapshot_files(archive) == files_before


@pytest.mark.parametrize("target", [".", "inside", "..", "../elsewhere/.."])
def test_consolidation_rejects_output_path_overlapping_input(spark, archive, target):
    with pytest.raises(ValueError, match="overlaps"):
        jobs.consolidate(spark, str(archive), f"file:{archive}/{target}")


def test_merge_inserts_each_missing_id_once(spark, archive, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    write_parquet(
        tmp_path / "corpus/part-0.parquet", [post(4, "kept")] * 2, schemas.POST
    )
    assert [
        jobs.merge_missing_posts(spark, str(archive), corpus_dir) for _ in range(2)
    ] == [3, 0]
    merged_df = read_corpus(spark, corpus_dir).select("id", "text")
    assert_rows_equal(
        merged_df, [(1, "first"), (2, None), (3, ""), (4, "kept"), (4, "kept")]
    )


def test_backfill_replaces_only_affected_windows_in_either_layout(
    spark, archive, tmp_path
):
    location = point(1.0, 2.0)
    statuses = [
        status(10 + window_index, 300 * window_index, geo_location=location)
        for window_index in (0, 2, 7)
    ] + [status(20, 900)]
    statuses_path = write_parquet(
        tmp_path / "statuses.parquet", statuses, schemas.STATUS
    )
    unaffected_dirs = [
        archive / f"{nth_window_end(2)}.parquet",
        archive / f"window_end_ms={nth_window_end(4)}",
    ]
    files_before = [snapshot_files(directory) for directory in unaffected_dirs]
    superseded_files = snapshot_files(archive / f"{nth_window_end(1)}.parquet")
    for _ in range(2):
        jobs.backfill(spark, statuses_path, str(archive))
        assert_rows_equal(
            read_archive(spark, str(archive)).select("id", "window_end_ms"),
            [
                (10, nth_window_end(1)),
                (2, nth_window_end(2)),
                (12, nth_window_end(3)),
                (4, nth_window_end(4)),
                (1, nth_window_end(4)),
                (17, nth_window_end(8)),
            ],
        )
    assert [snapshot_files(directory) for directory in unaffected_dirs] == files_before
    assert superseded_files.items() <= snapshot_files(archive).items()


def test_skewed_partition_is_split_across_tasks(spark):
    skewed_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS window_end_ms"
    )
    tasks_df = cluster_by_partition(skewed_df, "window_end_ms").selectExpr(
        "window_end_ms", "spark_partition_id() AS task"
    )
    assert (
        max(n_rows for _, n_rows in tasks_df.groupBy("task").count().collect())
        < 40_000 / 4
    )
    assert tasks_df.distinct().count() <= 51 + 8


def test_time_ordered_rows_are_not_shuffled(spark):
    sorted_df = spark.range(
        0, 40_000, 1, spark.sparkContext.defaultParallelism
    ).selectExpr("id DIV 100 AS window")
    assert cluster_by_partition(sorted_df, "window") is sorted_df
