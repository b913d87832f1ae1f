"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of its distinct words. All grades share that score and are separated by
ordered thresholds: P(grade > g) = sigmoid(score - threshold[g]). Weights are sparse and non-negative, so benign words
in a long document neither accumulate into a toxic score nor dilute one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.batches import (
    TokenBatch,
    batch_by_bytes,
    hash_strings,
    per_text,
    count_values,
)
from postlens.llm.training import SampleLimits, SparseMatrix, minimise, sigmoid
from postlens.session import create_small_dataframe

# L2 penalty pulling each weight towards its word's log ratio. Without it, co-occurring insults would split one weight.
REG_PARAM = 0.3
# With binary labels, the distinct offensive word counts that raise a text from mild (1) to strong (2) and severe (3).
GRADE_STEPS = (3, 6)

# Shrinkage constant: a log ratio estimated from this many toxic texts is halved.
_CONFIDENCE_Z_SCORE = 3
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of ``words``, their ``weights``, and the ascending ``thresholds`` between the grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self) -> Column:
        """Return a column that sums the weights of each text's distinct words."""
        words, weights = self.words, self.weights
        return per_text(
            lambda texts: pa.array(
                _restrict_to_vocabulary(_build_presence_matrix(texts), words).times(
                    weights
                )
            ),
            "double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        row = (
            self.words.view(np.int64).tolist(),
            self.weights.tolist(),
            self.thresholds.tolist(),
        )
        schema = "words array<bigint>, weights array<double>, thresholds array<double>"
        create_small_dataframe(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        words, weights, thresholds = spark.read.parquet(path).first()
        return cls(
            np.array(words, np.int64).view(np.uint64),
            np.array(weights, float),
            np.array(thresholds, float),
        )


def _build_presence_matrix(texts: pa.Array) -> SparseMatrix:
    """Build a binary document-term matrix with word hashes as column indices."""
    tokens = TokenBatch.words(texts)
    rows, word_ids = np.divmod(count_values(tokens.rows << 32 | tokens.ids)[0], 2**32)
    return SparseMatrix(
        rows.astype(np.int32),
        hash_strings(tokens.vocabulary)[word_ids],
        np.ones(len(word_ids), np.int8),
        len(texts),
    )


def _restrict_to_vocabulary(
    presence: SparseMatrix, vocabulary: np.ndarray
) -> SparseMatrix:
    """Keep only the columns in the sorted ``vocabulary`` and reindex them from 0."""
    indices = np.searchsorted(vocabulary, presence.columns)
    in_vocab = indices < len(vocabulary)
    in_vocab[in_vocab] = vocabulary[indices[in_vocab]] == presence.columns[in_vocab]
    return SparseMatrix(
        presence.rows[in_vocab],
        indices[in_vocab],
        presence.values[in_vocab],
        presence.n_rows,
    )


def _estimate_log_ratios(
    presence: SparseMatrix, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words significantly overrepresented in toxic texts, with shrinkage estimates of their log ratios."""
    words, n_toxic = count_values(presence.columns[is_toxic[presence.rows]])
    words = words[n_toxic > 1]
    n_toxic = n_toxic[n_toxic > 1]
    n_total = np.bincount(
        _restrict_to_vocabulary(presence, words).columns, minlength=len(words)
    )
    observed = np.array([n_toxic, n_total - n_toxic])
    expected = np.outer([is_toxic.mean(), 1 - is_toxic.mean()], n_total)
    log_lift = np.log(observed.clip(0.5) / expected.clip(1e-9))
    # Correct for multiple testing: among n benign words, a likelihood ratio of about n occurs by chance.
    is_significant = (log_lift[0] > 0) & (
        (observed * log_lift).sum(axis=0) >= np.log1p(len(words))
    )
    return (
        words[is_significant],
        ((log_lift[0] - log_lift[1]) * n_toxic / (n_toxic + _CONFIDENCE_Z_SCORE))[
            is_significant
        ],
    )


def _fit(presence: SparseMatrix, grades: np.ndarray, penalty: float) -> ToxicityModel:
    """Fit the model by penalised maximum likelihood.

    Weights are parameterised as squares and threshold gaps as exponentials, so neither can be negative.
    """
    n_thresholds = int(grades.max(initial=0))
    if n_thresholds == 0:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), np.empty(0))
    words, log_ratios = _estimate_log_ratios(presence, grades > 0)
    features = _restrict_to_vocabulary(presence, words)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_thresholds:], np.append(
            params[0], np.exp(params[1:n_thresholds].clip(-20, 20))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, gaps = unpack_params(params)
        cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.times(sqrt_weights**2)
        # P(grade) = sigmoid(lower_margin) - sigmoid(-upper_margin)
        #          = sigmoid(lower_margin) sigmoid(upper_margin) (1 - exp(-lower_margin - upper_margin))
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        width = np.diff(cutpoints)[grades]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-width))
        ).sum()
        width_term = np.exp(-width) / -np.expm1(-width)
        lower_grad = sigmoid(-lower_margin) + width_term
        upper_grad = sigmoid(-upper_margin) + width_term
        cutpoint_grad = np.bincount(grades, lower_grad, len(cutpoints)) - np.bincount(
            grades + 1, upper_grad, len(cutpoints)
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(1, gaps[1:])
        deviation = sqrt_weights**2 - log_ratios
        sqrt_weight_grad = (
            2
            * sqrt_weights
            * (
                features.transposed_times(upper_grad - lower_grad, len(words))
                + penalty * deviation
            )
        )
        return (loss + penalty / 2 * deviation @ deviation) / len(grades), np.append(
            gap_grad, sqrt_weight_grad
        ) / len(grades)

    sqrt_weights, gaps = unpack_params(
        minimise(
            objective,
            np.append(np.ones(n_thresholds), np.full(len(words), 0.3)),
            _MAX_ITERATIONS,
        )
    )
    is_active = sqrt_weights**2 > 1e-3
    return ToxicityModel(
        words[is_active], sqrt_weights[is_active] ** 2, np.cumsum(gaps)
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, label: Column, limits: SampleLimits
) -> tuple[SparseMatrix, np.ndarray]:
    sample = limits.draw(
        documents,
        labels.select("doc_id", label.cast("int").alias("label")).filter("label >= 0"),
    )
    return (
        SparseMatrix.stack(
            map(_build_presence_matrix, batch_by_bytes(sample["text"].combine_chunks()))
        ),
        sample["label"].to_numpy(),
    )


def fit_ordinal_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    limits: SampleLimits = SampleLimits(),
    penalty: float = REG_PARAM,
) -> ToxicityModel:
    """Fit a model on ``labels``, which map ``doc_id`` to a grade in ``label_col``, from 0 (non-toxic) upwards.

    Null and negative grades are ignored. If a text has several grades, the highest is used. With no toxic examples,
    the model classifies every text as non-toxic.
    """
    return _fit(*_sample_examples(documents, labels, F.col(label_col), limits), penalty)


def fit_from_binary_labels(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    grade_steps: Sequence[int] = GRADE_STEPS,
    limits: SampleLimits = SampleLimits(),
    penalty: float = REG_PARAM,
) -> ToxicityModel:
    """Fit a model like ``fit_ordinal_model``, but from binary toxicity labels.

    An initial fit identifies the offensive words: those whose weight is at least half the toxicity threshold. Toxic
    texts are then graded by how many of these words they contain, and the model is refitted on those grades.
    """
    presence, binary_labels = _sample_examples(
        documents, labels, F.col(label_col).cast("int") > 0, limits
    )
    binary_model = _fit(presence, binary_labels, penalty)
    is_offensive = binary_model.weights >= binary_model.thresholds.sum() / 2
    n_offensive = _restrict_to_vocabulary(presence, binary_model.words).times(
        is_offensive
    )
    return _fit(
        presence,
        binary_labels * (1 + np.searchsorted(grade_steps, n_offensive, "right")),
        penalty,
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade), ``p_toxic`` and ``toxic`` (grade above 0).

    Null or empty text gets the minimum severity, and a score exactly at a threshold gets the lower grade. Rows are
    scored independently, without truncation or a shuffle. Existing columns with the same names as the outputs are
    overwritten.
    """
    scored = documents.withColumn("severity", model.score())
    exceedance_probs = [
        1 / (1 + F.exp(threshold - F.col("severity")))
        for threshold in model.thresholds.tolist()
    ] or [F.lit(0.0)]
    return scored.withColumns(
        {
            "severity": sum(exceedance_probs),
            "grade": sum((prob > 0.5).cast("int") for prob in exceedance_probs),
            "p_toxic": exceedance_probs[0],
            "toxic": exceedance_probs[0] > 0.5,
        }
    )
