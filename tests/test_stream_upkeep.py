"""Tests that micro-batch cost scales with batch size rather than stream history, and that no input file is skipped."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postlens import schemas
from postlens.sources import folders
from postlens.sources.feed import stream_feed_lines, stream_statuses
from postlens.streaming import ingest, monitors, runner, sinks
from tests.failures import (
    crash_once_per_batch,
    write_landing_batches,
    drain_with_restarts,
)
from tests.tools import assert_rows_equal, timestamp_at, point, status

N_BATCHES = 20


def make_feed_line(number: int, payload: str) -> dict:
    return {"line_id": number, "received_at": timestamp_at(number), "payload": payload}


def status_line(number: int, status_id: int) -> dict:
    return make_feed_line(
        number,
        f'{{"id":{status_id},"user":{{"id":3,"n":1,"n":2}},"text":"said {status_id}"}}',
    )


def make_delete_notice(number: int, status_id: object) -> dict:
    return make_feed_line(number, f'{{"delete":{{"status":{{"id":{status_id}}}}}}}')


def list_data_files(output: Path) -> set[Path]:
    return {
        path for path in output.rglob("*.parquet") if "_checkpoint" not in path.parts
    }


@pytest.mark.parametrize(
    ("schema", "stream", "row", "start", "read"),
    [
        (
            schemas.STATUS,
            stream_statuses,
            status,
            ingest.start_first_deliveries,
            ingest.read_first_deliveries,
        ),
        (
            schemas.FEED_LINE,
            stream_feed_lines,
            status_line,
            ingest.start_feed_parser,
            ingest.read_parsed_statuses,
        ),
    ],
    ids=["statuses", "feed_lines"],
)
def test_restarted_stream_reads_file_with_old_mtime(
    spark, tmp_path, schema, stream, row, start, read
):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    start(
        stream(spark, write_landing_batches(landing, [[row(1, 1)]], schema)),
        output,
        drain=True,
    ).awaitTermination()
    write_landing_batches(landing, [[row(2, 2)], [row(3, 3)]], schema)
    os.utime(landing / "1.parquet", (time.time() - 30 * 86_400,) * 2)
    start(stream(spark, str(landing)), output, drain=True).awaitTermination()
    assert_rows_equal(read(spark, output).select("id"), [(1,), (2,), (3,)])
    assert list(Path(runner.get_checkpoint_path(output)).rglob("_COMPLETE")) == []


def test_archive_reads_each_batch_once(spark, tmp_path):
    rows = [
        status(number, 100 * number, geo_location=point(1.0, 1.0))
        for number in range(30)
    ]
    landing = write_landing_batches(
        tmp_path / "landing", [rows[offset::10] for offset in range(10)], schemas.STATUS
    )
    query = ingest.start_archive(
        stream_statuses(spark, landing), str(tmp_path / "output"), drain=True
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 30


@pytest.fixture
def costs(spark, tmp_path, monkeypatch) -> Callable:
    """Return a function that runs a job with one new status per batch and collects I/O metrics.

    The function returns ``(stored files listed, rows written)`` for each batch.
    """
    output = tmp_path / "output"
    listed_files = []
    batch_metrics = []
    original_for_each_batch = runner.for_each_batch

    def read_and_track_files(*args):
        df = folders.read_folders(*args)
        listed_files.extend(df.inputFiles())
        return df

    def measure_batch(action, batch, batch_id):
        files_before = list_data_files(output)
        n_listed = len(listed_files)
        action(batch, batch_id)
        batch_metrics.append(
            (
                len(listed_files) - n_listed,
                sum(
                    pq.read_metadata(f).num_rows
                    for f in list_data_files(output) - files_before
                ),
            )
        )

    def run_job(start_query: Callable) -> list[tuple[int, int]]:
        batches = [
            [status(n << 42, 1_200 * n, "word", geo_location=point(n, n))]
            for n in range(N_BATCHES)
        ]
        landing = write_landing_batches(tmp_path / "landing", batches, schemas.STATUS)
        start_query(
            stream_statuses(spark, landing, 1), str(output), drain=True
        ).awaitTermination()
        return batch_metrics

    for module in (sinks, monitors):
        monkeypatch.setattr(module, "read_folders", read_and_track_files)
    monkeypatch.setattr(
        runner,
        "for_each_batch",
        lambda df, action, *args: original_for_each_batch(
            df, partial(measure_batch, action), *args
        ),
    )
    return run_job


def test_density_map_is_rewritten_once_per_compaction_interval(spark, tmp_path, costs):
    batch_metrics = costs(partial(monitors.start_density, compact_every=8))
    assert [n_written for _, n_written in batch_metrics] == [1] * 8 + [9] + [1] * 7 + [
        17
    ] + [1] * 3
    assert (
        max(n_listed for n_listed, _ in batch_metrics) == 1
        and len(list_data_files(tmp_path / "output")) == 8
    )
    assert_rows_equal(
        monitors.read_density(spark, str(tmp_path / "output")).select("c"),
        [(1,)] * N_BATCHES,
    )


def test_first_deliveries_reads_and_compacts_single_id_range(spark, tmp_path, costs):
    assert (
        costs(partial(ingest.start_first_deliveries, compact_every=3))
        == [(0, 1), (1, 1), (2, 1), (3, 4)] * 5
    )
    assert len(list_data_files(tmp_path / "output")) == 5
    assert (
        ingest.read_first_deliveries(spark, str(tmp_path / "output")).count()
        == N_BATCHES
    )


def test_top_words_reads_single_hour_partition(costs):
    assert (
        costs(monitors.start_window_words) == ([(1, 2), (3, 3), (4, 4)] * 7)[:N_BATCHES]
    )


def test_deleted_statuses_are_purged_from_disk_and_not_reinserted(
    spark, tmp_path, monkeypatch
):
    # All feed lines are synthetic. A delete notice with a quoted id deletes nothing.
    batches = [
        [
            status_line(1, 10),
            status_line(2, 10),
            status_line(3, 11),
            make_delete_notice(40, 12),
            make_delete_notice(5, '"11"'),
        ],
        [
            make_delete_notice(6, 10),
            status_line(7, 12),
            status_line(8, 11),
            make_delete_notice(9, 12),
            status_line(10, 13),
            make_delete_notice(11, 13),
        ],
        [status_line(12, 10), make_delete_notice(13, 10)],
    ]
    lines = stream_feed_lines(
        spark,
        write_landing_batches(tmp_path / "landing", batches, schemas.FEED_LINE),
        1,
    )
    output = tmp_path / "output"
    crash_once_per_batch(monkeypatch)
    drain_with_restarts(
        lambda: ingest.start_applying_deletions(lines, str(output), drain=True)
    )
    assert_rows_equal(
        ingest.read_statuses_and_deletions(spark, str(output)).select(
            "line_id", "id", "deleted"
        ),
        [(3, 11, False), (8, 11, False), (6, 10, True), (9, 12, True), (11, 13, True)],
    )
    stored_texts = {
        text
        for path in output.rglob("*.parquet")
        for text in pq.read_table(path)["text"].to_pylist()
    }
    assert stored_texts == {"said 11", None}
