"""Streaming ingestion jobs: feed parsing, windowed archiving, sampling, deduplication and deletion handling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens import schemas
from postlens.functions import clock
from postlens.operators import feed, records, sampling
from postlens.operators.archive_audit import window_preview
from postlens.session import cached
from postlens.sources.archive import WINDOW_COLUMN
from postlens.streaming import runner
from postlens.streaming.sinks import (
    COMPACT_EVERY,
    AppendSink,
    FirstPerIdSink,
    read_table,
)

LIVE_SAMPLE_FRACTION = 0.3

# Output subdirectories for jobs that write two tables.
STATUSES = "statuses"
ARCHIVE = "archive"
QUARANTINE = "quarantine"

_DELIVERY_SCHEMA = f"{schemas.POST}, received_at timestamp"


def start_archive(
    statuses: DataFrame,
    output: str,
    *,
    by_event_time: bool = False,
    preview: Callable[[DataFrame], None] | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Archive geotagged statuses as posts, partitioned by five-minute arrival-time window.

    With ``by_event_time``, windows use the status's creation time instead. The query is stateless: rows are
    only tagged with their window, so late data always reaches its partition. The ``preview`` callback receives
    up to 20 rows for each window in a batch.
    """
    sink = AppendSink(output, folder_column=WINDOW_COLUMN)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, batch_id)
        if preview is not None:
            preview(window_preview(batch_df))

    archive_rows = records.to_archive_rows(
        statuses, clock.event_time() if by_event_time else "received_at"
    )
    return runner.for_each_batch(archive_rows, process_batch, output, drain)


def _start_feed(
    lines: DataFrame, status_sink: runner.BatchAction, output: str, drain: bool
) -> StreamingQuery:
    quarantine_sink = AppendSink(output, QUARANTINE)
    # Only quarantined lines need the raw payload, so avoid caching it for valid statuses.
    rejected_payload = F.when(F.col("verdict") != feed.STATUS, F.col("payload"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            feed.classify_lines(batch_df).withColumn("payload", rejected_payload)
        ) as classified:
            status_sink(feed.select_valid_statuses(classified), batch_id)
            quarantine_sink(feed.select_rejected_lines(classified), batch_id)

    return runner.for_each_batch(lines, process_batch, output, drain)


def start_feed_parser(
    lines: DataFrame, output: str, *, drain: bool = False
) -> StreamingQuery:
    """Write the feed's statuses to ``<output>/statuses`` and all other lines to ``<output>/quarantine``."""
    return _start_feed(lines, AppendSink(output, STATUSES), output, drain)


def start_feed_archive(
    lines: DataFrame, output: str, *, drain: bool = False
) -> StreamingQuery:
    """Archive the feed's geotagged statuses in ``<output>/archive``; rejected lines go to ``<output>/quarantine``."""
    archive_sink = AppendSink(output, ARCHIVE, WINDOW_COLUMN)
    return _start_feed(
        lines,
        lambda statuses, batch_id: archive_sink(
            records.to_archive_rows(statuses), batch_id
        ),
        output,
        drain,
    )


def read_parsed_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Read the statuses written by the feed parser, with their ``line_id``."""
    return read_table(
        spark, f"{output}/{STATUSES}", f"line_id bigint, {schemas.STATUS}"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read quarantined lines with their rejection ``reason`` and, for text sources, their ``source_file``."""
    return read_table(
        spark,
        f"{output}/{QUARANTINE}",
        f"{schemas.FEED_LINE}, reason string, source_file string",
    )


def start_sample(
    statuses: DataFrame,
    output: str,
    *,
    fraction: float = LIVE_SAMPLE_FRACTION,
    drain: bool = False,
) -> StreamingQuery:
    """Write a deterministic sample of the stream, matching the batch result of ``sample_by_id``."""
    sample = records.with_window(
        records.to_posts(sampling.sample_by_id(statuses, fraction))
    )
    return (
        runner.build_stream_writer(sample, output, drain)
        .format("parquet")
        .start(output)
    )


def read_sample(spark: SparkSession, output: str) -> DataFrame:
    """Read the sampled posts, with their arrival time and window."""
    return read_table(spark, output, f"{_DELIVERY_SCHEMA}, {WINDOW_COLUMN} bigint")


def start_first_deliveries(
    statuses: DataFrame,
    output: str,
    *,
    compact_every: int = COMPACT_EVERY,
    drain: bool = False,
) -> StreamingQuery:
    """Deduplicate posts by id, keeping the earliest delivery regardless of processing order.

    Ids are deduplicated against the output table, so there is no state to expire and no limit on lateness.
    """
    sink = FirstPerIdSink(output, F.col("received_at"), compact_every)
    return runner.for_each_batch(records.to_posts(statuses), sink, output, drain)


def read_first_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated posts, each with the ``received_at`` of its earliest delivery."""
    return read_table(spark, output, _DELIVERY_SCHEMA)


def start_applying_deletions(
    lines: DataFrame, output: str, *, drain: bool = False
) -> StreamingQuery:
    """Write the feed's statuses, and physically delete those referenced by a delete notice.

    The first notice for an id is kept as a tombstone, which suppresses its statuses however late they arrive.
    """
    sink = FirstPerIdSink(output, F.when(F.col("deleted"), F.zeroifnull("line_id")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.classify_lines(batch_df).drop("payload")) as classified:
            sink(feed.select_statuses_and_deletions(classified), batch_id)

    return runner.for_each_batch(lines, process_batch, output, drain)


def read_statuses_and_deletions(spark: SparkSession, output: str) -> DataFrame:
    """Read the non-deleted statuses, plus one tombstone row (``deleted`` is true) per deleted id."""
    return read_table(
        spark, output, f"line_id bigint, {schemas.STATUS}, deleted boolean"
    )
