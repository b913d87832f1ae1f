"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would need a large shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import clock, text
from postlens.operators.density import assign_cells, level_counts, with_ancestors
from postlens.operators.ordering import RunningAggregate, with_running_totals
from postlens.operators.totals import global_aggregate
from postlens.session import setting

# 2^14 registers give a standard error below 1%. Low-cardinality sketches stay small and nearly exact.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1/10,000.
QUANTILE_ACCURACY = 10_000

# By default a task falls back to sort-based aggregation above 128 groups. This many sketches use at most 32 MB.
_SKETCHES_PER_TASK = 2_048


def _percentiles(
    value_col: str, percents: tuple[int, ...], suffix: str = ""
) -> list[Column]:
    quantiles = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent}{suffix}")
        for index, percent in enumerate(percents)
    ]


def users_per_cell(posts: DataFrame, max_length: int) -> DataFrame:
    """Return exact post counts and approximate distinct authors per cell, for geohash lengths up to ``max_length``.

    Posts are scanned once to build sketches for the finest cells, which are then rolled up to the coarser cells.
    """
    leaf_sketches = (
        assign_cells(posts, max_length)
        .groupBy("geohash")
        .agg(
            F.count("*").alias("c"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        )
    )
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return (
        with_ancestors(leaf_sketches, range(1, max_length + 1))
        .groupBy("geohash", "hash_length")
        .agg(
            F.sum("c").alias("c"),
            F.least(approx_users, F.sum("c")).alias("approx_users"),
        )
    )


def vocabulary_size(posts: DataFrame) -> DataFrame:
    """Count term occurrences per UTC hour, with approximate hourly and cumulative distinct term counts."""
    hourly_sketches = (
        posts.filter(F.col("ts").isNotNull())
        .select("ts", "text")
        .withColumn("hour_start", clock.utc_hour("ts"))
        .select("hour_start", F.explode(text.terms()).alias("term"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.hll_sketch_agg("term", HLL_PRECISION).alias("terms"),
        )
    )
    running_union = RunningAggregate(F.col("terms"), F.hll_union_agg, F.hll_union)
    with setting(
        posts.sparkSession,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
        _SKETCHES_PER_TASK,
    ):
        cumulative_sketches = with_running_totals(
            hourly_sketches, ["hour_start"], terms_to_date=running_union
        )
    return cumulative_sketches.select(
        "hour_start",
        "n_occurrences",
        F.hll_sketch_estimate("terms").alias("approx_terms"),
        F.hll_sketch_estimate("terms_to_date").alias("approx_terms_to_date"),
    )


def arrival_delay_quantiles(statuses: DataFrame) -> DataFrame:
    """Estimate percentiles of creation-to-arrival latency, in microseconds, per UTC hour of arrival."""
    return (
        statuses.filter(F.col("ts").isNotNull())
        .withColumn("delay", F.unix_micros("received_at") - F.unix_micros("ts"))
        .groupBy(clock.utc_hour("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            *_percentiles("delay", (50, 90, 99), "_us"),
            F.max("delay").alias("max_us"),
        )
    )


def density_breaks(posts: DataFrame, lengths: range) -> DataFrame:
    """Estimate percentiles of posts per non-empty cell at each geohash length, for use as map legend breaks."""
    return (
        level_counts(posts, lengths)
        .groupBy("hash_length")
        .agg(
            F.count("*").alias("n_cells"),
            *_percentiles("c", (50, 75, 90, 99)),
            F.max("c").alias("max_c"),
        )
    )


def merge_word_summaries(partial_counts: DataFrame, n_counters: int) -> DataFrame:
    """Merge ``(word, c)`` rows from previous summaries and new counts into one fixed-size summary.

    Implements the Misra-Gries merge from Agarwal et al., "Mergeable Summaries" (2012): sum the counts, then
    decrement each by the ``n_counters + 1``-th largest. A retained word is undercounted by at most
    ``1 / (n_counters + 1)`` of all occurrences. One row with a null word holds the total decrement, so
    a summary always sums to the exact number of occurrences.
    """
    counts = partial_counts.groupBy("word").agg(F.sum("c").alias("c"))
    # N occurrences yield fewer than sqrt(2N) distinct counts, so this histogram fits in a single partition.
    histogram = counts.groupBy("c").agg(F.count("word").alias("n_words"))
    cumulative_histogram = histogram.withColumn(
        "n_words", F.sum("n_words").over(Window.orderBy(F.desc("c")))
    )
    decrement = F.zeroifnull(
        global_aggregate(
            cumulative_histogram.filter(F.col("n_words") > n_counters), F.max("c")
        )
    )
    with_decrements = counts.withColumn("taken", F.least("c", decrement))
    adjusted_counts = with_decrements.selectExpr(
        "stack(2, word, c - taken, NULL, taken) AS (word, c)"
    )
    return (
        adjusted_counts.filter(F.col("c") > 0)
        .groupBy("word")
        .agg(F.sum("c").alias("c"))
    )


def frequent_words(summary: DataFrame, n_counters: int, min_share: float) -> DataFrame:
    """Return heavy-hitter candidates: words that may reach ``min_share`` of all occurrences, given the error bound."""
    error_bound = 1 / n_counters
    if min_share <= error_bound:
        raise ValueError(
            f"{n_counters} counters cannot find all words with a share of {min_share}"
        )
    estimates = summary.select(
        "word",
        F.col("c").alias("approx_c"),
        global_aggregate(summary, F.sum("c")).alias("n_words"),
    )
    is_candidate = F.col("approx_c") >= F.col("n_words") * (min_share - error_bound)
    return estimates.filter(F.col("word").isNotNull() & is_candidate)
