"""Helpers for writing streaming input files and injecting sink failures."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from postlens.streaming import sinks
from tests.tools import write_parquet

MAX_RESTARTS = 20


def write_landing_batches(
    landing_dir: Path, batches: Iterable[list[dict]], schema: str
) -> str:
    """Write each batch atomically as one file, with a later modification time than all previous files."""
    for rows in batches:
        file_index = len(list(landing_dir.glob("*.parquet")))
        temp_file = Path(write_parquet(landing_dir / "_incoming", rows, schema))
        os.utime(temp_file, (time.time() - 600 + file_index,) * 2)
        temp_file.rename(landing_dir / f"{file_index}.parquet")
    return str(landing_dir)


def crash_once_per_batch(monkeypatch) -> None:
    """Make every sink fail after its first write of each batch, so that the stream replays the written batch."""
    crashed_batches = set()

    def inject_crash(write: Callable) -> Callable:
        def write_and_crash(sink, batch_df, batch_id):
            write(sink, batch_df, batch_id)
            if (sink.table, batch_id) not in crashed_batches:
                crashed_batches.add((sink.table, batch_id))
                raise OSError("simulated crash")

        return write_and_crash

    for sink_class in (sinks.AppendSink, sinks.MergeSink, sinks.FirstPerIdSink):
        monkeypatch.setattr(sink_class, "__call__", inject_crash(sink_class.__call__))


def drain_with_restarts(start_query: Callable[[], StreamingQuery]) -> None:
    """Start a draining stream again after each simulated crash, until it ends."""
    for _ in range(MAX_RESTARTS):
        try:
            start_query().awaitTermination()
            return
        except StreamingQueryException as exc:
            if "simulated crash" not in str(exc):
                raise
    raise AssertionError("the stream never finished")
