"""Topic modelling for posts, and topic shares by region.

On posts of a dozen words, unsupervised topic models find languages and stock phrases instead of subjects. However,
authors label their own subjects with hashtags, which are shared across languages. So all hashtags serve as *anchors*:

1. Link each anchor to a parent, the more frequent anchor it is most strongly associated with, to form clusters.
2. Seed the topics with the largest clusters. Assign every other cluster to the topic with the most similar terms.
3. Train naive Bayes on the anchored texts to predict the topic of all posts.

Anchors, clusters and terms stay in distributed tables. Only a name and two totals per topic are collected to the
driver, and the weights of the most frequent terms are broadcast, up to a fixed size limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators.density import with_geohash
from postlens.operators.lookups import find_count_threshold, lookup
from postlens.operators.ordering import top_k_per_group
from postlens.operators.totals import global_aggregate
from postlens.session import freeze

N_TOPICS = 16
TYPICAL_TERMS = 10

# Minimum number of distinct texts a cluster needs to seed a topic.
MIN_TEXTS = 5
# The association score (``bond``) of two anchors is their co-occurrence count minus MIN_LIFT times the count expected
# by chance. An anchor is linked to a parent only if that score is at least MIN_SHARE_OF_BEST_BOND of its highest score.
MIN_LIFT = 1.5
MIN_SHARE_OF_BEST_BOND = 0.25

# Size limit for the broadcast terms and their weights.
MAX_COMMON_BYTES = 2**24
_ROW_BYTES, _WEIGHT_BYTES = 48, 4

_SMOOTHING = 0.5
# Log-likelihoods are fixed-point multiples of 2^-20, so their sums do not depend on summation order.
_UNIT = 2**20

AnchorExtractor = Callable[[], Column]


@dataclass(frozen=True)
class TopicModel:
    """Naive Bayes topic classifier.

    ``counts`` has ``(term, per_topic)``: the number of anchored texts in each topic that contain the term.
    """

    counts: DataFrame
    n_texts: Sequence[int]
    # Total term count per topic, including smoothing.
    n_uses: Sequence[float]

    @classmethod
    def of(cls, term_counts: DataFrame, n_topics: int) -> TopicModel:
        """Build a model from ``(topic, term, c)`` rows. Rows with a null term hold the number of texts."""
        sums = (
            F.sum(F.when(F.col("topic") == topic, F.col("c")).otherwise(0))
            for topic in range(n_topics)
        )
        counts = freeze(
            term_counts.groupBy("term").agg(F.array(*sums).alias("per_topic"))
        )
        totals = F.array(
            *(F.sum(F.col("per_topic")[topic]) for topic in range(n_topics))
        )
        (_, n_texts, _), (_, term_totals, n_terms) = sorted(
            counts.groupBy(F.col("term").isNotNull())
            .agg(totals, F.count("*"))
            .collect()
        )
        return cls(
            counts.dropna(), n_texts, [n + _SMOOTHING * n_terms for n in term_totals]
        )

    def _usage(self) -> list[Column]:
        return [
            (F.col("per_topic")[topic] + _SMOOTHING) / total
            for topic, total in enumerate(self.n_uses)
        ]

    def _with_weights(self, term_counts: DataFrame, max_common_bytes: int) -> DataFrame:
        """Add ``weights``, the term's log-likelihood for each topic.

        Every row with a known term appears once with its weights, and every item appears at least once.
        Frequent terms use a broadcast join, so only the rows for the remaining terms are shuffled.
        """
        weights = F.array(
            *(F.ceil(F.log(prob) * _UNIT - 0.5).cast("int") for prob in self._usage())
        )
        doc_freq = sum(F.col("per_topic")[topic] for topic in range(len(self.n_texts)))
        vocab = self.counts.select(
            "term", doc_freq.alias("c"), weights.alias("weights")
        )
        row_size = (
            F.octet_length("term") + _ROW_BYTES + _WEIGHT_BYTES * len(self.n_texts)
        )
        min_count = find_count_threshold(vocab, max_common_bytes, row_size)
        common = vocab.filter(F.col("c") >= min_count).drop("c")
        rare = vocab.filter(F.col("c") < min_count).drop("c")

        weighted = term_counts.join(F.broadcast(common), "term", "left")
        if not min_count:
            return weighted
        unmatched = freeze(term_counts.join(F.broadcast(common), "term", "anti"))
        return weighted.unionByName(lookup(unmatched, rare, "term", salt="item"))

    def classify(
        self, term_counts: DataFrame, max_common_bytes: int = MAX_COMMON_BYTES
    ) -> DataFrame:
        """Predict ``(item, topic)`` from ``(item, term, c)``. The topic is null if all terms are out of vocabulary."""
        scores = [
            F.sum(F.col("c").cast("bigint") * F.col("weights")[topic])
            + round(math.log(n_texts) * _UNIT)
            for topic, n_texts in enumerate(self.n_texts)
        ]
        scored = (
            self._with_weights(term_counts, max_common_bytes)
            .groupBy("item")
            .agg(F.array(*scores).alias("fits"))
        )
        return scored.select(
            "item",
            (F.array_position("fits", F.array_max("fits")) - 1)
            .cast("int")
            .alias("topic"),
        )

    def typical_terms(self, n_terms: int = TYPICAL_TERMS) -> DataFrame:
        """Return ``(topic, typical_terms)``: each topic's frequent, over-represented terms, which omits stop words."""
        probs = self._usage()
        mean = sum(
            prob * (n / sum(self.n_texts))
            for prob, n in zip(probs, self.n_texts, strict=True)
        )
        exploded = self.counts.select(
            "term",
            mean.alias("mean"),
            F.posexplode(F.array(*probs)).alias("topic", "usage"),
        )
        scored = exploded.withColumn(
            "typicality", F.col("usage") * F.log(F.col("usage") / F.col("mean"))
        )
        top_terms = top_k_per_group(
            scored, "topic", [F.desc("typicality"), "term"], n_terms
        )
        sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        return top_terms.groupBy("topic").agg(sorted_terms.alias("typical_terms"))


def _find_parent_anchors(texts: DataFrame) -> DataFrame:
    """Return ``(anchor, leader)`` for each anchor that has a parent. Two anchors co-occur when they are consecutive."""
    pairs = (
        texts.select(F.inline(text.adjacent_pairs("anchors")).alias("a", "b"))
        .groupBy("a", "b")
        .count()
    )
    symmetric_pairs = pairs.union(pairs.select("b", "a", "count")).toDF(
        "anchor", "leader", "n"
    )
    cooccurrences = freeze(
        symmetric_pairs.groupBy("anchor", "leader").agg(F.sum("n").alias("n"))
    )
    marginals = cooccurrences.groupBy("anchor").agg(F.sum("n"))
    with_marginals = lookup(
        cooccurrences, marginals.toDF("anchor", "size"), "anchor", salt="leader"
    )
    with_marginals = lookup(
        with_marginals, marginals.toDF("leader", "leader_size"), "leader", salt="anchor"
    )
    expected_count = (
        F.col("size")
        / global_aggregate(cooccurrences, F.sum("n"))
        * F.col("leader_size")
    )
    associations = with_marginals.withColumn(
        "bond", F.col("n") - MIN_LIFT * expected_count
    ).filter(F.col("bond") > 0)

    is_more_frequent = F.struct("leader_size", "leader") > F.struct("size", "anchor")
    best_parent = F.max(F.when(is_more_frequent, F.struct("bond", "leader"))).alias(
        "upward"
    )
    candidates = associations.groupBy("anchor").agg(
        best_parent, F.max("bond").alias("strongest")
    )
    parent_links = candidates.filter(
        F.col("upward.bond") >= MIN_SHARE_OF_BEST_BOND * F.col("strongest")
    )
    return parent_links.select("anchor", "upward.leader")


def _resolve_root_anchors(parents: DataFrame) -> DataFrame:
    """Replace each ``leader`` with its cluster's root by pointer jumping. Each iteration doubles the hops covered."""
    while True:
        parents = freeze(parents)
        grandparents = lookup(
            parents, parents.toDF("leader", "next"), "leader", salt="anchor", how="left"
        )
        if grandparents.filter(F.col("next").isNotNull()).isEmpty():
            return parents
        parents = grandparents.select(
            "anchor", F.coalesce("next", "leader").alias("leader")
        )


def fit_topics(
    posts: DataFrame, n_topics: int = N_TOPICS, anchors: AnchorExtractor = text.hashtags
) -> TopicModel | None:
    """Fit up to ``n_topics`` topics, or return None if no anchor cluster has enough texts.

    Texts are deduplicated first, so duplicates cannot create a topic.
    For a corpus without hashtags, pass ``text.distinct_terms`` as ``anchors``.
    """
    anchored = posts.select("text").filter(F.size(anchors()) > 0).distinct()
    texts = freeze(
        anchored.select(
            text.distinct_terms().alias("terms"), anchors().alias("anchors")
        )
    )
    # Assign each text to one of its anchors by hash, so that texts with many anchors carry no extra weight.
    sampled_anchor = F.get("anchors", F.pmod(F.hash("terms"), F.size("anchors")))
    terms_and_null = F.array_append("terms", F.lit(None).cast("string"))
    assigned = texts.select(sampled_anchor.alias("anchor"), "terms")
    with_root = lookup(
        assigned,
        _resolve_root_anchors(_find_parent_anchors(texts)),
        "anchor",
        salt="terms",
        how="left",
    )
    exploded = with_root.select(
        F.coalesce("leader", "anchor").alias("item"),
        F.explode(terms_and_null).alias("term"),
    )
    term_counts = freeze(exploded.groupBy("item", "term").agg(F.count("*").alias("c")))

    cluster_sizes = term_counts.filter(
        F.col("term").isNull() & (F.col("c") >= MIN_TEXTS)
    )
    if not (
        seeds := [
            row.item
            for row in cluster_sizes.orderBy(F.desc("c"), "item").take(n_topics)
        ]
    ):
        return None
    with_topic = term_counts.withColumn(
        "topic", (F.array_position(F.lit(seeds), F.col("item")) - 1).cast("int")
    )
    labelled = with_topic.filter("topic >= 0")
    unlabelled = with_topic.filter("topic < 0").drop("topic")
    predictions = TopicModel.of(labelled, len(seeds)).classify(unlabelled).dropna()
    return TopicModel.of(
        labelled.unionByName(lookup(unlabelled, predictions, "item", salt="term")),
        len(seeds),
    )


def regional_topics(
    posts: DataFrame,
    length: int,
    n_topics: int = N_TOPICS,
    anchors: AnchorExtractor = text.hashtags,
) -> DataFrame:
    """Return one row per observed topic and geohash cell, with the topic's share of the corpus and of the cell.

    Every post with at least one term is counted. Posts that share no term with any topic get a null topic, and posts
    without valid coordinates get a null ``geohash``. ``n_anchored`` of the ``n_posts`` contain an anchor; for the
    others the topic is inferred from their terms alone.
    """
    non_blank = with_geohash(
        posts.select("location", "text").filter(~text.is_blank("text")), length
    )
    text_counts = freeze(non_blank.groupBy("text", "geohash").count())
    n_anchored = (
        F.when(F.size(anchors()) > 0, F.col("count")).otherwise(0).alias("n_anchored")
    )
    items = text_counts.select(
        F.struct(F.xxhash64("text"), "geohash", "count", n_anchored).alias("item"),
        "text",
    )

    if model := fit_topics(text_counts, n_topics, anchors):
        term_counts = items.select(
            "item", F.explode(text.distinct_terms()).alias("term"), F.lit(1).alias("c")
        )
        assigned = model.classify(term_counts)
    else:
        assigned = items.withColumn("topic", F.lit(None).cast("int"))
    totals = F.sum("item.count").alias("n_posts"), F.sum("item.n_anchored").alias(
        "n_anchored"
    )
    counts = freeze(assigned.groupBy("topic", "item.geohash").agg(*totals))
    if model:
        counts = counts.join(F.broadcast(model.typical_terms()), "topic", "left")
    else:
        counts = counts.withColumn("typical_terms", F.lit(None).cast("array<string>"))

    def sum_posts_by(partition_col: str) -> Column:
        return F.sum("n_posts").over(Window.partitionBy(partition_col))

    return counts.select(
        "topic",
        F.coalesce("typical_terms", F.array()).alias("typical_terms"),
        (sum_posts_by("topic") / global_aggregate(text_counts, F.sum("count"))).alias(
            "corpus_share"
        ),
        "geohash",
        "n_posts",
        "n_anchored",
        (F.col("n_posts") / sum_posts_by("geohash")).alias("region_share"),
    )
