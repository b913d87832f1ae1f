"""A streaming classifier that periodically retrains on accumulated data and hot-swaps models.

Each batch is scored by the latest published model before it is archived, so a delivery is never scored by a
model trained on it. Models are swapped between batches, so no batch is lost or scored twice.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.models import evaluation
from postlens.models.classifiers import MediaModel, fit_hashed, hash_examples
from postlens.models.registry import ModelRegistry
from postlens.operators import records
from postlens.session import cached
from postlens.sources.files import FileSystemClient
from postlens.streaming import runner
from postlens.streaming.scoring import (
    PREDICTION_SCHEMA,
    to_live_examples,
    score_examples,
)
from postlens.streaming.sinks import AppendSink, read_table

# Hourly, at one batch per minute.
RETRAIN_INTERVAL_BATCHES = 60

# Subdirectories of the job's output.
MODELS = "models"
PREDICTIONS = "predictions"
CORPUS_FEATURES = "corpus_features"
LIVE_FEATURES = "live_features"


class _RefreshingClassifier:
    """A ``foreachBatch`` handler that scores each batch, archives its features and periodically retrains."""

    def __init__(
        self,
        corpus: DataFrame,
        output: str,
        fit: Callable[[DataFrame], MediaModel],
        every: int,
        wait: bool,
    ) -> None:
        self._corpus = corpus
        self._fit = fit
        self._every = every
        self._wait = wait
        self._registry = ModelRegistry(corpus.sparkSession, f"{output}/{MODELS}")
        self._load = lru_cache(maxsize=1)(self._registry.load)
        self._predictions = AppendSink(output, PREDICTIONS)
        self._corpus_features = AppendSink(output, CORPUS_FEATURES)
        self._live_features = AppendSink(output, LIVE_FEATURES)
        self._trainer = ThreadPoolExecutor(1, "postlens-retrain")
        self._training: Future | None = None

    def _retrain(self) -> None:
        spark = self._corpus.sparkSession
        hashed_corpus = hash_examples(
            records.to_labelled_examples(self._corpus).drop("id")
        )
        # The sink is idempotent and the corpus is always batch 0, so it is only scanned and written once.
        self._corpus_features(hashed_corpus, 0)
        table_paths = filter(
            FileSystemClient(spark).exists,
            (self._corpus_features.table, self._live_features.table),
        )
        with cached(
            spark.read.schema(hashed_corpus.schema).parquet(*table_paths)
        ) as features:
            self._registry.publish(self._fit(features))

    def _current_version(self, batch_id: int) -> int:
        has_model = self._registry.latest_version() is not None
        if self._training is None and (
            not has_model or (batch_id > 0 and batch_id % self._every == 0)
        ):
            # The training thread inherits the stream's job group, so stopping the stream also cancels training.
            self._training = self._trainer.submit(
                inheritable_thread_target(self._corpus.sparkSession)(self._retrain)
            )
        if self._training is not None and (
            self._training.done() or self._wait or not has_model
        ):
            # Propagate training errors so that the stream fails instead of continuing with a stale model.
            self._training.result()
            self._training = None
        return self._registry.latest_version()

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._current_version(batch_id)
        with cached(batch_df):
            predictions = score_examples(batch_df, self._load(version))
            self._predictions(
                predictions.withColumn("model_version", F.lit(version)), batch_id
            )
            self._live_features(
                hash_examples(batch_df.select("text", "label")), batch_id
            )


def start_refreshing_classifier(
    statuses: DataFrame,
    corpus: DataFrame,
    output: str,
    *,
    retrain_every: int = RETRAIN_INTERVAL_BATCHES,
    fit: Callable[[DataFrame], MediaModel] = fit_hashed,
    drain: bool = False,
) -> StreamingQuery:
    """Score every status, retraining on the corpus and all previous statuses every ``retrain_every`` batches.

    The corpus is hashed once, when the first model is trained, and each status is hashed on arrival. ``fit``
    receives all stored ``(label, features)`` rows.

    By default, training runs in the background while the previous model keeps scoring. With ``drain``, latency is
    not a concern, so the stream blocks on each new model, which makes replays reproducible. Models that another
    job publishes to ``<output>/models`` are also picked up.
    """
    classifier = _RefreshingClassifier(corpus, output, fit, retrain_every, wait=drain)
    return runner.for_each_batch(to_live_examples(statuses), classifier, output, drain)


def read_versioned_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions, one per delivery, with the ``model_version`` that produced each."""
    return read_table(
        spark, f"{output}/{PREDICTIONS}", f"{PREDICTION_SCHEMA}, model_version int"
    )


def accuracy_by_version(spark: SparkSession, output: str) -> DataFrame:
    """Compute confusion matrix metrics for each model version over the statuses it scored."""
    return evaluation.confusion(
        read_versioned_predictions(spark, output), "model_version"
    )
