"""Corpus profiling and word frequency analysis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import profile, vocabulary
from postlens.sources.corpus import read_corpus


@dataclass(frozen=True)
class CorpusProfile:
    """Summary of a corpus. The DataFrames are lazy, so each is computed only when an action runs on it."""

    schema: str
    first_rows: DataFrame
    row_count: DataFrame
    statistics: DataFrame
    class_balance: DataFrame
    top_words: DataFrame


def register_views(posts: DataFrame) -> None:
    """Register the temporary views ``posts`` and ``words (word, cnt)``."""
    posts.createOrReplaceTempView("posts")
    vocabulary.explode_words(posts).createOrReplaceTempView("words")


def profile_corpus(spark: SparkSession, corpus_path: str) -> CorpusProfile:
    """Profile a corpus and rank its words. The views from ``register_views`` remain registered in the session."""
    posts = read_corpus(spark, corpus_path)
    register_views(posts)
    return CorpusProfile(
        schema=posts.schema.treeString(),
        first_rows=posts.limit(profile.PREVIEW_ROWS),
        row_count=posts.agg(F.count("*").alias("n_posts")),
        statistics=profile.describe(posts),
        class_balance=profile.class_balance(posts),
        top_words=vocabulary.top_words(vocabulary.word_counts(posts)),
    )
