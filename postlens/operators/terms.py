"""Term statistics: media association, trending terms, bigrams and collocations."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import clock, text
from postlens.operators import records
from postlens.operators.lookups import lookup
from postlens.operators.ordering import top_k_per_group
from postlens.operators.totals import global_aggregate
from postlens.operators.vocabulary import explode_terms_by_day
from postlens.session import freeze

# An (author, day) pair with more posts than this is treated as a hot key.
BUSY_POSTS = 256
# Limit the broadcast to the hottest keys (2 MB of hashes). Any other key has less than 1/2^18 of all posts.
MAX_BUSY_DAYS = 2**18


def media_counts(posts: DataFrame, min_posts: int) -> DataFrame:
    """Return ``(term, n_posts, n_media)`` for each term that appears in at least ``min_posts`` posts."""
    return (
        posts.select("has_media", "text")
        .select("has_media", F.explode(text.distinct_terms()).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_posts"), F.count_if("has_media").alias("n_media"))
        .filter(F.col("n_posts") >= min_posts)
    )


def media_association(posts: DataFrame, min_posts: int = 10) -> DataFrame:
    """Compute each frequent term's media rate and its ``lift`` over the media rate of all posts."""
    media_rates = media_counts(posts, min_posts).withColumn(
        "media_rate", F.col("n_media") / F.col("n_posts")
    )
    return media_rates.withColumn(
        "lift",
        F.try_divide("media_rate", global_aggregate(posts, F.avg(records.label()))),
    )


def _count_daily_users(posts: DataFrame) -> DataFrame:
    """Count distinct authors per term and UTC day, returning ``(post_day, term, n_users)``.

    Texts are grouped by author and day to deduplicate terms. A hot key would overload one task, so its
    texts are exploded before the shuffle and deduplicated by partial aggregation instead.
    """
    keyed_posts = posts.select(
        "user_id",
        "ts",
        "text",
        F.xxhash64("user_id", clock.utc_day("ts")).alias("author_day"),
    )
    hot_keys = (
        keyed_posts.groupBy("author_day").count().filter(F.col("count") > BUSY_POSTS)
    )
    broadcast_keys = F.broadcast(
        hot_keys.orderBy(F.desc("count"), "author_day").limit(MAX_BUSY_DAYS)
    )
    regular_terms = explode_terms_by_day(
        keyed_posts.join(broadcast_keys, "author_day", "anti"), "user_id", distinct=True
    )
    hot_key_terms = explode_terms_by_day(
        keyed_posts.join(broadcast_keys, "author_day", "semi"), "user_id"
    ).distinct()
    return (
        regular_terms.unionByName(hot_key_terms)
        .groupBy("post_day", "term")
        .agg(F.count("user_id").alias("n_users"))
    )


def find_trending_terms(posts: DataFrame, k: int = 20, min_users: int = 3) -> DataFrame:
    """Return the top ``k`` terms per UTC day by day-over-day growth in distinct authors.

    Counting authors instead of posts prevents a single high-volume account from creating a trend.
    """
    daily_users = _count_daily_users(posts)
    trending_terms = (
        daily_users.withColumn(
            "n_users_before", clock.previous_day_count("n_users", of="term")
        )
        .withColumn("growth", (F.col("n_users") + 1) / (F.col("n_users_before") + 1))
        .filter(
            (F.col("n_users") >= min_users)
            & (F.col("n_users") > F.col("n_users_before"))
        )
    )
    ranked = top_k_per_group(
        trending_terms, "post_day", [F.desc("growth"), F.desc("n_users"), "term"], k
    )
    return ranked.select(
        "post_day", "rank", "term", "n_users", "n_users_before", "growth"
    )


def bigram_counts(posts: DataFrame) -> DataFrame:
    """Count pairs of adjacent terms within posts, returning ``(first_term, second_term, c)``."""
    post_terms = posts.select(text.terms().alias("terms"))
    bigrams = post_terms.select(
        F.inline(text.adjacent_pairs("terms")).alias("first_term", "second_term")
    )
    return bigrams.groupBy("first_term", "second_term").agg(F.count("*").alias("c"))


def collocations(posts: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams with at least ``min_count`` occurrences and their ``lift`` (observed over expected count)."""
    first = F.col("first_term")
    second = F.col("second_term")
    # Each bigram also counts towards its two marginals and the grand total, with null as the wildcard.
    grouping_sets = product((first, F.lit(None)), (second, F.lit(None)))
    grouping_keys = F.array(
        *(
            F.struct(a.alias("first_term"), b.alias("second_term"))
            for a, b in grouping_sets
        )
    )
    is_frequent = F.col("c") >= min_count
    # Most bigrams are rare, so prune them early. The marginals of a frequent bigram always meet the threshold too.
    frequent_counts = freeze(
        bigram_counts(posts)
        .select(F.inline(grouping_keys), "c")
        .filter(is_frequent | first.isNull() | second.isNull())
        .groupBy(first, second)
        .agg(F.sum("c").alias("c"))
        .filter(is_frequent)
    )
    first_marginals = frequent_counts.filter(second.isNull()).select(
        first, F.col("c").alias("starting")
    )
    second_marginals = frequent_counts.filter(first.isNull()).select(
        second, F.col("c").alias("ending")
    )
    total = global_aggregate(
        frequent_counts.filter(first.isNull() & second.isNull()), F.sum("c")
    )
    lift = F.col("c") / F.col("starting") * (total / F.col("ending"))
    with_first_marginal = lookup(
        frequent_counts.dropna(), first_marginals, "first_term", salt="second_term"
    )
    with_marginals = lookup(
        with_first_marginal, second_marginals, "second_term", salt="first_term"
    )
    return with_marginals.select(first, second, "c", lift.alias("lift"))
