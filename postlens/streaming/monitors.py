"""Streaming jobs that maintain metrics tables for the live feed. Late rows are not dropped by default.

Metrics with one row per window use Spark's state store. Metrics keyed by word or geohash cell would grow too
large for it, so each batch is aggregated separately and merged into the output table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens import schemas
from postlens.functions import clock, text
from postlens.operators import density, records, sketches, vocabulary
from postlens.operators.ordering import top_k_per_group
from postlens.session import cached, checkpoint_by_key, setting
from postlens.sources.folders import get_partition_values, read_folders
from postlens.streaming import runner
from postlens.streaming.sinks import (
    COMPACT_EVERY,
    AppendSink,
    MergeSink,
    aggregate_by_key,
    merge_on_read_sink,
    read_unmerged_rows,
    read_table,
    upsert_by_key,
    window_sink,
    with_period,
)

ALLOWED_LATENESS_MS = clock.MINUTE_MS
WORD_COUNTERS = 4_000
FREQUENT_SHARE = 0.001

# Output subdirectories for jobs that write two tables.
COUNTS = "counts"
LATE_STATUSES = "late_statuses"
TOP_LISTS = "top_lists"

_ADD_CELLS = aggregate_by_key(["geohash"], c=F.sum, last_received_at=F.max)

# Partial aggregation leaves only a few rows per task, and each state partition writes files in every batch.
_STATE_PARTITIONS = 2


def _start_window_aggregation(
    events: DataFrame,
    window_ms: int,
    agg_exprs: list[Column],
    output: str,
    watermark: str | None,
    drain: bool,
) -> StreamingQuery:
    """Aggregate over ``time`` windows that slide every five minutes, and upsert each window's latest metrics."""
    if watermark is not None:
        events = events.withWatermark("time", watermark)
    windows = events.groupBy(
        F.window("time", f"{window_ms} milliseconds", f"{clock.WINDOW_MS} milliseconds")
    )
    metrics = (
        windows.agg(*agg_exprs)
        .withColumn("window_end_ms", F.unix_millis("window.end"))
        .drop("window")
    )
    writer = runner.build_stream_writer(with_period(metrics), output, drain).outputMode(
        "update"
    )
    sink = MergeSink(output, "period_ms", upsert_by_key("window_end_ms"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only updates state when a batch is evaluated, so force evaluation even if it was already written.
        with cached(batch_df):
            batch_df.count()
            sink(batch_df, batch_id)

    with setting(
        events.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return writer.foreachBatch(process_batch).start()


def start_window_counts(
    statuses: DataFrame,
    output: str,
    *,
    watermark: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Count statuses, geotagged statuses and media statuses per five-minute arrival-time window.

    State grows by one row per window. A ``watermark`` such as '2 days' bounds the state and drops rows behind it.
    """
    agg_exprs = [
        F.count("*").alias("n_statuses"),
        F.count("geo_location").alias("n_geotagged"),
        F.count_if(records.has_media()).alias("n_media"),
    ]
    events = statuses.select(
        "geo_location", "media_entities", F.col("received_at").alias("time")
    )
    return _start_window_aggregation(
        events, clock.WINDOW_MS, agg_exprs, output, watermark, drain
    )


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts per window."""
    return read_table(
        spark,
        output,
        "window_end_ms bigint, n_statuses bigint, n_geotagged bigint, n_media bigint",
    )


def start_media_rate(
    statuses: DataFrame,
    output: str,
    *,
    minutes: int = 30,
    watermark: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Count statuses and media statuses over event-time windows of length ``minutes``, sliding every five minutes."""
    agg_exprs = [
        F.count("*").alias("n_statuses"),
        F.count_if(records.has_media()).alias("n_media"),
    ]
    events = statuses.select("media_entities", clock.event_time().alias("time"))
    return _start_window_aggregation(
        events, minutes * clock.MINUTE_MS, agg_exprs, output, watermark, drain
    )


def read_media_rate(spark: SparkSession, output: str) -> DataFrame:
    """Return the current fraction of media statuses per sliding window."""
    counts = read_table(
        spark, output, "window_end_ms bigint, n_statuses bigint, n_media bigint"
    )
    return counts.withColumn("media_rate", F.col("n_media") / F.col("n_statuses"))


def start_late_arrivals(
    statuses: DataFrame,
    output: str,
    *,
    lateness_ms: int = ALLOWED_LATENESS_MS,
    drain: bool = False,
) -> StreamingQuery:
    """Count on-time and late statuses per event-time window, and write the late ones to a side table.

    A status is late if it arrives more than ``lateness_ms`` after its window ends. Unlike a watermark, this
    depends only on the row itself, so replays are deterministic.
    """
    counts_sink = window_sink(
        output, COUNTS, n_on_time=F.sum, n_late=F.sum, last_received_at=F.max
    )
    late_sink = AppendSink(output, LATE_STATUSES)
    is_late = F.col("received_at") > F.timestamp_millis(
        F.col("window_end_ms") + lateness_ms
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_sink(batch_df.filter(is_late), batch_id)
        window_counts = batch_df.groupBy("window_end_ms").agg(
            F.count_if(~is_late).alias("n_on_time"),
            F.count_if(is_late).alias("n_late"),
            F.max("received_at").alias("last_received_at"),
        )
        counts_sink(window_counts, batch_id)

    return runner.for_each_batch(
        records.with_window(statuses, clock.event_time()), process_batch, output, drain
    )


def read_late_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current on-time and late status counts per window."""
    schema = "window_end_ms bigint, n_on_time bigint, n_late bigint, last_received_at timestamp"
    return read_table(spark, f"{output}/{COUNTS}", schema)


def read_late_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Read the late statuses, each with its event-time window."""
    return read_table(
        spark, f"{output}/{LATE_STATUSES}", f"{schemas.STATUS}, window_end_ms bigint"
    )


def start_density(
    statuses: DataFrame,
    output: str,
    *,
    length: int = 5,
    compact_every: int = COMPACT_EVERY,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain running status counts per geohash cell. Between compactions, each batch writes only its deltas."""
    sink = merge_on_read_sink(output, _ADD_CELLS, compact_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cells = batch_df.groupBy("geohash").agg(
            F.count("*").alias("c"), F.max("received_at").alias("last_received_at")
        )
        sink(cells, batch_id)

    geohashed = density.assign_cells(statuses, length, "geo_location").select(
        "geohash", "received_at"
    )
    return runner.for_each_batch(geohashed, process_batch, output, drain)


def read_density(spark: SparkSession, output: str) -> DataFrame:
    """Read the current density map. Shares are computed at read time, since every batch changes all of them."""
    partial_counts = read_unmerged_rows(
        spark, output, "geohash string, c bigint, last_received_at timestamp"
    )
    cells = _ADD_CELLS(partial_counts.limit(0), partial_counts)
    return density.with_shares(cells).select(
        "geohash", "c", "p", "p_scaled", "last_received_at"
    )


def start_window_words(
    statuses: DataFrame,
    output: str,
    *,
    k: int = vocabulary.TOP_WORDS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the ``k`` most frequent words per five-minute arrival-time window.

    Late data can move any word into the top ``k``, so full counts are also stored, partitioned by hour. Each batch
    appends its counts and re-ranks only the affected windows.
    """
    counts_sink = AppendSink(output, COUNTS, "period_ms")
    top_words_sink = MergeSink(
        output, "period_ms", upsert_by_key("window_end_ms"), TOP_LISTS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_period(
                vocabulary.word_counts(batch_df, "window_end_ms"), clock.HOUR_MS
            )
        ) as batch_counts:
            counts_sink(batch_counts, batch_id)
            hours = get_partition_values(batch_counts, "period_ms")
            windows = get_partition_values(batch_counts, "window_end_ms")
        totals = (
            read_folders(
                batch_df.sparkSession,
                counts_sink.table,
                "period_ms",
                hours,
                batch_counts.schema,
            )
            .filter(F.col("window_end_ms").isin(windows))
            .groupBy("period_ms", "window_end_ms", "word")
            .agg(F.sum("c").alias("c"))
        )
        top_words_sink(
            top_k_per_group(totals, "window_end_ms", [F.desc("c"), "word"], k), batch_id
        )

    return runner.for_each_batch(
        records.with_window(statuses).select("window_end_ms", "text"),
        process_batch,
        output,
        drain,
    )


def read_top_words(spark: SparkSession, output: str) -> DataFrame:
    """Read the current most frequent words per window."""
    return read_table(
        spark,
        f"{output}/{TOP_LISTS}",
        "window_end_ms bigint, rank int, word string, c bigint",
    )


def start_frequent_words(
    statuses: DataFrame,
    output: str,
    *,
    n_counters: int = WORD_COUNTERS,
    drain: bool = False,
) -> StreamingQuery:
    """Track the most frequent words across the stream in a heavy-hitters sketch of ``n_counters`` rows."""

    def merge_summaries(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return sketches.merge_word_summaries(
            existing.unionByName(updates), n_counters
        ).withColumn("summary", F.lit(0))

    sink = MergeSink(output, "summary", merge_summaries)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(vocabulary.word_counts(batch_df).withColumn("summary", F.lit(0)), batch_id)

    return runner.for_each_batch(statuses.select("text"), process_batch, output, drain)


def read_frequent_words(
    spark: SparkSession,
    output: str,
    n_counters: int = WORD_COUNTERS,
    min_share: float = FREQUENT_SHARE,
) -> DataFrame:
    """Return all words with a relative frequency of at least ``min_share``, accurate to within ``1 / n_counters``."""
    return sketches.frequent_words(
        read_table(spark, output, "word string, c bigint"), n_counters, min_share
    )


def start_unknown_tokens(
    statuses: DataFrame, corpus: DataFrame, output: str, *, drain: bool = False
) -> StreamingQuery:
    """Count total and out-of-vocabulary tokens (those absent from ``corpus``) per arrival-time window.

    The vocabulary is too large to broadcast. It is built and partitioned once, so only the batches are shuffled.
    Each batch is pre-aggregated before the join, so a frequent token contributes only one row per window.
    """
    known_tokens = checkpoint_by_key(
        vocabulary.token_vocabulary(corpus), "token"
    ).withColumn("known", F.lit(True))
    sink = window_sink(output, n_statuses=F.sum, n_tokens=F.sum, n_unknown=F.sum)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Count each status once: on its first token, or on the null placeholder row if it has no tokens.
        token_counts = (
            batch_df.select(
                "window_end_ms",
                F.posexplode_outer(text.tokens()).alias("position", "token"),
            )
            .groupBy("window_end_ms", "token")
            .agg(
                F.count_if(F.zeroifnull("position") == 0).alias("n_first"),
                F.count("token").alias("c"),
            )
        )
        window_counts = (
            token_counts.join(known_tokens, "token", "left")
            .groupBy("window_end_ms")
            .agg(
                F.sum("n_first").alias("n_statuses"),
                F.sum("c").alias("n_tokens"),
                F.sum(F.when(F.col("known"), 0).otherwise(F.col("c"))).alias(
                    "n_unknown"
                ),
            )
        )
        sink(window_counts, batch_id)

    return runner.for_each_batch(
        records.with_window(statuses).select("window_end_ms", "text"),
        process_batch,
        output,
        drain,
    )


def read_unknown_tokens(spark: SparkSession, output: str) -> DataFrame:
    """Return the current out-of-vocabulary token rate per window."""
    counts = read_table(
        spark,
        output,
        "window_end_ms bigint, n_statuses bigint, n_tokens bigint, n_unknown bigint",
    )
    return counts.withColumn("unknown_rate", F.try_divide("n_unknown", "n_tokens"))
