"""Feature extraction queries (tokens, hashed counts and word vectors) and unsupervised topic modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models import topics
from postlens.models.features import with_hashed_counts, with_tokens
from postlens.models.neighbours import with_nearest
from postlens.models.skipgram import VECTOR_SIZE, train_token_vectors
from postlens.models.word_vectors import learn_from_text
from postlens.plans import sql_parts as sql
from postlens.sources import tables


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into the lowercase tokens that all models use as input."""
    return with_tokens(tables.posts(spark, data_dir)).select(
        "id", "tokens", F.size("tokens").alias("n_tokens")
    )


TOKENIZE_POSTS_SQL = (
    f"SELECT id, {sql.TOKENS} AS tokens, len(tokens)::INTEGER AS n_tokens FROM posts"
)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as a sparse vector of token counts over 262,144 hashed features."""
    return with_hashed_counts(tokenize_posts(spark, data_dir)).drop("tokens")


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-dimensional word vector for every token in the corpus."""
    return train_token_vectors(with_tokens(tables.posts(spark, data_dir)))


def embed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each status as the mean of its token vectors, which are trained on the corpus."""
    vectors = learn_from_text(tables.posts(spark, data_dir))
    return vectors.embed(
        with_tokens(tables.statuses(spark, data_dir)).select("id", "tokens")
    )


def nearest_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among tokens with at least ten occurrences, find each one's five nearest neighbours by vector similarity."""
    return with_nearest(
        fit_word_vectors(spark, data_dir).filter(F.col("c") >= 10),
        "token",
        VECTOR_SIZE,
        k=5,
    )


def discover_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus topics with their top terms and their share of each length-2 geohash cell."""
    return topics.regional_topics(tables.posts(spark, data_dir), 2)
