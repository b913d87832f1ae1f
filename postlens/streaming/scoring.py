"""Streaming inference with a saved media model. These jobs do not train on the stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import clock
from postlens.models import evaluation
from postlens.models.classifiers import MediaModel
from postlens.operators import records, sampling
from postlens.operators.lookups import apply_bloom_filter
from postlens.session import cached
from postlens.sources.folders import get_partition_values, read_folders
from postlens.streaming import runner
from postlens.streaming.ingest import LIVE_SAMPLE_FRACTION
from postlens.streaming.sinks import AppendSink, read_table, window_sink, with_period

PREDICTION_SCHEMA = "id bigint, received_at timestamp, label double, probability double, prediction double"

# Subdirectory for copy counts per delivery and batch. The underscore hides it from readers of the accuracy table.
_COPIES = "_copies"


def to_live_examples(statuses: DataFrame) -> DataFrame:
    """Return ``(id, received_at, text, label)`` for every status, geotagged or not."""
    return records.with_label(records.to_posts(statuses)).select(
        "id", "received_at", "text", "label"
    )


def score_examples(examples: DataFrame, model: MediaModel) -> DataFrame:
    """Score a batch of live examples and return the ``PREDICTION_SCHEMA`` columns."""
    return model.score(examples, "id", "received_at", "label")


def start_predictions(
    statuses: DataFrame, model_path: str, output: str, *, drain: bool = False
) -> StreamingQuery:
    """Score every status with the saved model and store the predictions."""
    model = MediaModel.load(statuses.sparkSession, model_path)
    sink = AppendSink(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(score_examples(batch_df, model), batch_id)

    return runner.for_each_batch(
        to_live_examples(statuses), process_batch, output, drain
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored predictions, one per delivery."""
    return read_table(spark, output, PREDICTION_SCHEMA)


def _with_sample_increment(
    batch_counts: DataFrame, prior_counts: DataFrame, fraction: float
) -> DataFrame:
    """Add ``picked``: the increase in each delivery's sampled copy count due to the current batch."""
    prior_totals = (
        apply_bloom_filter(prior_counts, batch_counts, "delivery")
        .groupBy("delivery")
        .agg(F.sum("copies").alias("before"))
    )
    running_counts = batch_counts.join(prior_totals, "delivery", "left").withColumns(
        {
            "before": F.zeroifnull("before"),
            "after": F.zeroifnull("before") + F.col("copies"),
        }
    )
    sampled_before, sampled_after = (
        sampling.sampled_copy_count(n, fraction, "delivery")
        for n in ("before", "after")
    )
    return running_counts.withColumn("picked", sampled_after - sampled_before)


def _aggregate_window_counts(
    batch_df: DataFrame, deliveries: DataFrame, model: MediaModel
) -> DataFrame:
    """Count total, media, sampled and correctly classified sampled statuses per window."""
    predictions = model.score(
        apply_bloom_filter(
            batch_df, deliveries.filter(F.col("picked") > 0), "delivery"
        ),
        "delivery",
        "label",
    )
    correct_deliveries = (
        evaluation.correct(predictions)
        .select("delivery", F.lit(True).alias("is_right"))
        .distinct()
    )
    return (
        deliveries.join(correct_deliveries, "delivery", "left")
        .groupBy("window_end_ms")
        .agg(
            F.sum("copies").alias("n_statuses"),
            F.sum("n_media").alias("n_media"),
            F.sum("picked").alias("n_scored"),
            F.sum(F.when(F.col("is_right"), F.col("picked")).otherwise(0)).alias(
                "n_correct"
            ),
        )
    )


def start_live_accuracy(
    statuses: DataFrame,
    model_path: str,
    output: str,
    *,
    fraction: float = LIVE_SAMPLE_FRACTION,
    report: Callable[[DataFrame], None] | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Score a sample of the stream with the saved model, and track accuracy per five-minute arrival-time window.

    The sampling fraction applies to a delivery's total copy count across batches, and no text is shuffled.
    After each batch, the ``report`` callback receives the cumulative metrics for the affected windows.
    """
    model = MediaModel.load(statuses.sparkSession, model_path)
    metrics_sink = window_sink(
        output, n_statuses=F.sum, n_media=F.sum, n_scored=F.sum, n_correct=F.sum
    )
    copies_sink = AppendSink(output, _COPIES, "period_ms")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        agg_exprs = F.count("*").alias("copies"), F.count_if(F.col("label") == 1).alias(
            "n_media"
        )
        with cached(
            with_period(
                batch_df.groupBy("window_end_ms", "delivery").agg(*agg_exprs),
                clock.HOUR_MS,
            )
        ) as batch_counts:
            copy_counts = batch_counts.select(
                "delivery",
                "copies",
                F.lit(batch_id).cast("bigint").alias("batch"),
                "period_ms",
            )
            stored_counts = read_folders(
                spark,
                copies_sink.table,
                "period_ms",
                get_partition_values(batch_counts, "period_ms"),
                copy_counts.schema,
            )
            deliveries = _with_sample_increment(
                batch_counts, stored_counts.filter(F.col("batch") < batch_id), fraction
            )
            metrics_sink(
                _aggregate_window_counts(batch_df, deliveries, model), batch_id
            )
            copies_sink(copy_counts, batch_id)
            if report is not None:
                metrics = read_live_accuracy(spark, output)
                is_affected_window = F.col("window_end_ms").isin(
                    get_partition_values(batch_counts, "window_end_ms")
                )
                report(metrics.filter(is_affected_window).orderBy("window_end_ms"))

    delivery_key = F.concat_ws("@", "id", F.unix_micros("received_at"))
    examples = records.with_window(to_live_examples(statuses)).withColumn(
        "delivery", delivery_key
    )
    return runner.for_each_batch(examples, process_batch, output, drain)


def read_live_accuracy(spark: SparkSession, output: str) -> DataFrame:
    """Return the current accuracy and test error per window."""
    schema = "window_end_ms bigint, n_statuses bigint, n_media bigint, n_scored bigint, n_correct bigint"
    return evaluation.with_accuracy(read_table(spark, output, schema))
