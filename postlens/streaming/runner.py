"""Helpers for starting streaming queries that run until stopped or until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_INTERVAL = "1 minute"

BatchAction = Callable[[DataFrame, int], None]


def get_checkpoint_path(output: str) -> str:
    """Return the checkpoint location for ``output``. Readers skip names with a leading underscore."""
    return f"{output}/_checkpoint"


def build_stream_writer(
    stream: DataFrame, output: str, drain: bool
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every minute or, with ``drain``, processes available data and stops."""
    trigger = {"availableNow": True} if drain else {"processingTime": BATCH_INTERVAL}
    return stream.writeStream.option(
        "checkpointLocation", get_checkpoint_path(output)
    ).trigger(**trigger)


def for_each_batch(
    stream: DataFrame, action: BatchAction, output: str, drain: bool
) -> StreamingQuery:
    """Start a query that calls ``action`` on each micro-batch. The last batch is replayed after a failure."""
    return build_stream_writer(stream, output, drain).foreachBatch(action).start()
