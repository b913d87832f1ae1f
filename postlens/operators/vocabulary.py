"""Word counts and vocabulary statistics. Partial aggregation combines frequent words before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import clock, text
from postlens.operators.ordering import RunningAggregate, top_k, with_running_totals
from postlens.operators.totals import global_aggregate

TOP_WORDS = 20


def explode_words(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode posts into one ``(*keep_cols, word, cnt)`` row per unnormalised word, with ``cnt`` set to 1."""
    texts = posts.select(*keep_cols, "text")
    return texts.select(
        *keep_cols,
        F.explode(text.words()).alias("word"),
        F.lit(1).cast("bigint").alias("cnt"),
    )


def word_counts(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each word per group, returning ``(*group_cols, word, c)``."""
    return (
        explode_words(posts, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.sum("cnt").alias("c"))
    )


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words in ``counts``, with their ranks."""
    return top_k(counts, [F.desc("c"), "word"], k)


def token_vocabulary(posts: DataFrame) -> DataFrame:
    """Return one row per distinct ``token``."""
    return posts.select(F.explode(text.tokens()).alias("token")).distinct()


def token_counts(posts: DataFrame) -> DataFrame:
    """Return each token's total count and document frequency as ``(token, c, n_posts)``."""
    tokenized = posts.select(text.tokens().alias("tokens"))
    # Append each post's distinct tokens to its full token array, so one aggregation yields both counts.
    concatenated = tokenized.select(
        F.size("tokens").alias("n_tokens"),
        F.concat("tokens", F.array_distinct("tokens")).alias("listed"),
    )
    is_occurrence = F.col("position") < F.col("n_tokens")
    return (
        concatenated.select(
            "n_tokens", F.posexplode_outer("listed").alias("position", "token")
        )
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(
            F.count_if(is_occurrence).alias("c"),
            F.count_if(~is_occurrence).alias("n_posts"),
        )
    )


def coverage(posts: DataFrame) -> DataFrame:
    """Rank tokens by frequency and compute their cumulative share of all token occurrences."""
    ranked = with_running_totals(
        token_counts(posts),
        [F.desc("c"), "token"],
        rank=RunningAggregate(F.lit(1)),
        covered=RunningAggregate(F.col("c")),
    )
    cumulative_share = F.col("covered") / global_aggregate(ranked, F.sum("c"))
    return ranked.select(
        "token", "c", "n_posts", "rank", cumulative_share.alias("coverage")
    )


def explode_terms_by_day(
    posts: DataFrame, *keep_cols: str, distinct: bool = False
) -> DataFrame:
    """Explode posts into one ``(*keep_cols, post_day, term)`` row per term occurrence, skipping null timestamps.

    ``distinct`` deduplicates the output. It shuffles texts, which are much smaller than the exploded rows, and
    concatenates them per day and ``keep_cols``, so use it only when those groups are small.
    """
    daily_texts = posts.filter(F.col("ts").isNotNull()).select(
        *keep_cols, "text", clock.utc_day("ts").alias("post_day")
    )
    if distinct:
        # Range partitioning gives each task few days, so a downstream count by day shuffles few partial aggregates.
        grouped = daily_texts.repartitionByRange("post_day", *keep_cols).groupBy(
            "post_day", *keep_cols
        )
        daily_texts = grouped.agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    terms = text.distinct_terms() if distinct else text.terms()
    return daily_texts.select(*keep_cols, "post_day", F.explode(terms).alias("term"))


def growth(posts: DataFrame) -> DataFrame:
    """Return total, distinct and new term counts per UTC day, with the cumulative vocabulary size."""
    daily_term_counts = (
        explode_terms_by_day(posts)
        .groupBy("post_day", "term")
        .agg(F.count("*").alias("c"))
    )
    # There is one row per term and day, so each window partition is bounded by the number of days.
    is_new = F.col("post_day") == F.min("post_day").over(Window.partitionBy("term"))
    daily_stats = (
        daily_term_counts.withColumn("is_new", is_new)
        .groupBy("post_day")
        .agg(
            F.sum("c").alias("n_occurrences"),
            F.count("*").alias("n_terms"),
            F.count_if("is_new").alias("n_new"),
        )
    )
    # An unpartitioned window is safe here because only one row per day remains.
    return daily_stats.withColumn(
        "vocabulary_size", F.sum("n_new").over(Window.orderBy("post_day"))
    )
