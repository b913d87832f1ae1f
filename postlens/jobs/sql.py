"""Ad hoc SQL queries over a corpus, its geohash cells, its words and model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs.training import register_predictions
from postlens.jobs.words import register_views
from postlens.operators.density import with_geohash
from postlens.sources.corpus import read_corpus

DEFAULT_GEOHASH_LENGTH = 3


def run_query(
    spark: SparkSession,
    corpus_path: str,
    statement: str,
    model_path: str | None = None,
    length: int = DEFAULT_GEOHASH_LENGTH,
) -> DataFrame:
    """Run SQL against the views ``posts`` (with a ``geohash``), ``words`` and, if a model is given, ``predictions``."""
    posts = with_geohash(read_corpus(spark, corpus_path), length)
    register_views(posts)
    if model_path is not None:
        register_predictions(posts, model_path)
    return spark.sql(statement)
