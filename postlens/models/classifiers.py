"""Models that predict from a post's text whether it has media."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.features import build_hashing_tf, row_hash, with_tokens
from postlens.models.stages import MeanEmbedding, TextTokenizer
from postlens.models.word_vectors import MAX_CORE, WordVectors, learn_from_text
from postlens.operators.sampling import SEED
from postlens.session import cached, create_small_dataframe
from postlens.sources.files import FileSystemClient

TREE_DEPTH = 5
LOGISTIC_PENALTY = 0.01
LOGISTIC_ITERATIONS = 10

# Each task returns a dense 2 MB gradient per iteration, so cap the task count by row count and use tree aggregation
# to avoid sending every gradient to one node.
_MIN_ROWS_PER_GRADIENT_TASK = 100_000
_AGGREGATION_DEPTH = 3
# Tree training partitions scale with the square root of the row count: 16 for a million rows, 15,626 for a trillion.
_ROOT_ROWS_PER_PARTITION = 64

_PLAIN, _MEDIA = "0.0", "1.0"


def check_model_folder(spark: SparkSession, path: str) -> None:
    """Raise if saving to ``path`` would overwrite anything other than an existing model."""
    FileSystemClient(spark).require_only(path, "{metadata,stages,word_vectors}")


@dataclass(frozen=True)
class MediaModel:
    """An end-to-end pipeline from raw text to a media prediction.

    The tree pipeline tokenizes, embeds, indexes the labels, classifies, and decodes the result to ``predicted_label``.
    The logistic pipeline tokenizes, hashes and classifies. Once saved, either can be loaded with
    ``PipelineModel.load`` to score raw text.
    """

    pipeline: PipelineModel

    @property
    def is_tree(self) -> bool:
        return isinstance(self.pipeline.stages[1], MeanEmbedding)

    @property
    def classifier(self) -> DecisionTreeClassificationModel | LogisticRegressionModel:
        return self.pipeline.stages[-2 if self.is_tree else -1]

    @property
    def media_index(self) -> int:
        """The class index for "has media". Tree models index labels by frequency, so it can be 0."""
        return self.pipeline.stages[-1].getLabels().index(_MEDIA) if self.is_tree else 1

    def with_indexed_label(self, examples: DataFrame) -> DataFrame:
        """Add ``indexed_label``, this model's class index for each row's ``label``."""
        return examples.withColumn(
            "indexed_label", (F.col("label") == self.media_index).cast("double")
        )

    def prepare(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Compute ``features`` from ``text`` and return them with ``keep_cols`` (all columns by default)."""
        tokenizer, featurizer = self.pipeline.stages[:2]
        return featurizer.transform(
            tokenizer.transform(df).select(*(keep_cols or df.columns), "tokens")
        ).drop("tokens")

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``probability`` (of having media) and ``prediction`` (the predicted label) from ``features``."""
        media_index = self.media_index
        return self.classifier.transform(features_df).select(
            *features_df.columns,
            vector_to_array("probability")[media_index].alias("probability"),
            (F.col("prediction") == media_index).cast("double").alias("prediction"),
        )

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Score ``text`` and return ``keep_cols`` (all columns by default) with ``probability`` and ``prediction``.

        Null text is scored as empty. Keep only the columns you need: tree models with a large vocabulary shuffle rows.
        """
        return self.predict(self.prepare(df, *keep_cols)).drop("features")

    def save(self, path: str) -> None:
        """Save the model in Spark ML format, replacing any existing model only after the write completes."""
        spark = SparkSession.active()
        check_model_folder(spark, path)
        FileSystemClient(spark).swap_in(path, self.pipeline.save)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MediaModel:
        """Load a saved decision tree or logistic regression model."""
        return cls(PipelineModel.read().session(spark).load(path))


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    return examples.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()


def majority_label(examples: DataFrame) -> float:
    """Return the most frequent ``label``, or 0 on a tie."""
    n_plain, n_media = _count_labels(examples)
    return float(n_media > n_plain)


def _fallback_examples(spark: SparkSession) -> DataFrame:
    """Return one negative example to train on when a sample or fold is empty, so the model always predicts 0."""
    return create_small_dataframe(
        spark, [([""], 0.0)], "tokens array<string>, label double"
    )


def fit_tree(
    examples: DataFrame,
    vectors: WordVectors | None = None,
    max_core: int = MAX_CORE,
    seed: int = SEED,
) -> MediaModel:
    """Fit a decision tree on the mean word vectors of ``(text, label)`` rows.

    If ``vectors`` is not given, word vectors are trained on the same rows. Training is deterministic.
    """
    n_plain, n_media = _count_labels(examples)
    embedding = MeanEmbedding(
        vectors or learn_from_text(examples, max_core, seed, n_plain + n_media)
    )
    labels_by_frequency = [_MEDIA, _PLAIN] if n_media > n_plain else [_PLAIN, _MEDIA]
    indexer = StringIndexerModel.from_labels(
        labels_by_frequency, "label", "indexed_label"
    )
    estimator = DecisionTreeClassifier(
        labelCol="indexed_label", maxDepth=TREE_DEPTH, impurity="gini", seed=seed
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=labels_by_frequency
    )

    tokenized = (
        with_tokens(examples)
        if n_plain + n_media
        else _fallback_examples(examples.sparkSession)
    )
    embedded = embedding.transform(
        tokenized.select("tokens", "label", row_hash(tokenized))
    )
    # Spark samples split candidates per partition, so the partitioning must depend only on the data.
    n_partitions = math.isqrt(n_plain + n_media) // _ROOT_ROWS_PER_PARTITION + 1
    with cached(
        embedded.repartition(n_partitions, "lot").sortWithinPartitions("lot", "label")
    ) as train_df:
        tree = estimator.fit(indexer.transform(train_df))
    return MediaModel(
        PipelineModel([TextTokenizer(), embedding, indexer, tree, decoder])
    )


def hash_examples(examples: DataFrame) -> DataFrame:
    """Replace ``text`` with hashed ``features`` for logistic regression. The result can be reused across fits."""
    return build_hashing_tf().transform(with_tokens(examples)).drop("text", "tokens")


def _repartition_for_training(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Reduce the partition count if it is too high for the number of rows.

    The input may be a small subset of a large table, so this uses ``repartition``: with ``coalesce``, the few remaining
    tasks would scan the whole table. Sorting makes the row order independent of shuffle arrival order.
    """
    n_tasks = n_rows // _MIN_ROWS_PER_GRADIENT_TASK + 1
    if n_tasks >= train_df.rdd.getNumPartitions():
        return train_df
    repartitioned = train_df.select("features", "label").repartition(n_tasks)
    return repartitioned.sortWithinPartitions(F.xxhash64("features", "label"))


def fit_hashed(hashed: DataFrame, penalty: float = LOGISTIC_PENALTY) -> MediaModel:
    """Fit a logistic regression with an L2 ``penalty`` on cached ``(features, label)`` rows."""
    spark = hashed.sparkSession
    n_rows = hashed.count()
    train_df = (
        hashed if n_rows else build_hashing_tf().transform(_fallback_examples(spark))
    )
    estimator = LogisticRegression(
        maxIter=LOGISTIC_ITERATIONS,
        regParam=penalty,
        family="binomial",
        aggregationDepth=_AGGREGATION_DEPTH,
    )
    lr_model = estimator.fit(_repartition_for_training(train_df, n_rows))
    # Clear the training summary: it references the session, which would be serialised with every scoring task.
    # That fails in Spark 4.1 once the session has used an Observation.
    lr_model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return MediaModel(PipelineModel([TextTokenizer(), build_hashing_tf(), lr_model]))


def fit_logistic(examples: DataFrame, penalty: float = LOGISTIC_PENALTY) -> MediaModel:
    """Fit a logistic regression on the hashed token counts of ``(text, label)`` rows."""
    with cached(hash_examples(examples.select("text", "label"))) as hashed:
        return fit_hashed(hashed, penalty)
