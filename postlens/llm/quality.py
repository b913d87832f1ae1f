"""Weakly supervised quality classifier (Dawid and Skene, 1979; Ratner et al., 2016).

Overlapping heuristic labelling functions (*labellers*) vote on each document or abstain. Expectation-maximisation
estimates each labeller's accuracy from their agreement and converts the votes into probabilistic labels. These labels
train a logistic regression model on hashed features, which can also score texts on which all labellers abstain.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.batches import batch_by_bytes, per_text
from postlens.llm.text_signals import FEATURE_BITS, TokenizedTexts, TextSignals
from postlens.llm.training import SampleLimits, SparseMatrix, minimise, sigmoid
from postlens.session import create_small_dataframe

JUNK, ABSTAIN, GOOD = -1, 0, 1
QUALITY_THRESHOLD = 0.5
REG_PARAM = 1e-5
# The corpus is aggregated to one count per vote pattern, so this limit caps the result at 3^12 rows.
MAX_LABELLERS = 12

# The prior on each labeller's accuracy is equivalent to seven correct votes out of ten.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
_EM_STEPS, _SCORER_STEPS = 500, 60
_TRAINING_BATCH_BYTES = 2**18

Labeller = Callable[[TextSignals], np.ndarray]


def vote(
    junk: np.ndarray | bool = False, good: np.ndarray | bool = False
) -> np.ndarray:
    """Convert two boolean masks into labeller votes. ``junk`` takes precedence where both are true."""
    return np.where(junk, JUNK, np.where(good, GOOD, ABSTAIN))


LABELLERS: Mapping[str, Labeller] = {
    "symbols": lambda s: vote(junk=s.noisy > 0.2),
    "punctuation": lambda s: vote(junk=s.marks_per_token > 1.2),
    "shouting": lambda s: vote(junk=(s.capitals > 0.4) & (s.n_tokens > 2)),
    "stuttering": lambda s: vote(junk=s.stutters > 0.25),
    "repeated_phrases": lambda s: vote(junk=s.echoes > 0.4),
    "one_token_dominates": lambda s: vote(
        junk=(s.commonest > 0.25) & (s.n_tokens >= 12)
    ),
    "plain_words": lambda s: vote(
        junk=s.plain < 0.6, good=(s.plain > 0.9) & (s.stutters < 0.1)
    ),
    "fresh_wording": lambda s: vote(junk=s.fresh < 0.4, good=s.fresh > 0.8),
    "function_words": lambda s: vote(
        junk=(s.short < 0.08) & (s.n_tokens >= 30),
        good=(s.short > 0.2) & (s.echoes < 0.2) & (s.noisy < 0.1),
    ),
    "sentences": lambda s: vote(
        junk=(s.stops < 0.005) & (s.n_tokens >= 100),
        good=(s.stops > 0.02) & (s.commonest < 0.15) & (s.fresh > 0.7),
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the accuracy of each labeller."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        log_odds = np.log(self.accuracies / (1 - self.accuracies))
        return sigmoid(np.log(self.prior / (1 - self.prior)) + votes @ log_odds)

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by expectation-maximisation over the distinct vote patterns and their counts."""
        model = cls(0.5, np.full(patterns.shape[1], _PRIOR_ACCURACY))
        for _ in range(_EM_STEPS):
            n_good = counts * model.posterior(patterns)
            n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (
                patterns == JUNK
            )
            accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                counts @ (patterns != ABSTAIN) + _PRIOR_VOTES
            )
            previous = model
            model = cls((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
            if np.abs(model.accuracies - previous.accuracies).max() < 1e-9:
                break
        return model


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed features, with the estimated ``accuracies`` keyed by labeller name."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]

    def score(self) -> Column:
        """Return the probability that the text is good, or 0 if it has no tokens."""
        weights, bias = self.weights, self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = TokenizedTexts(texts).features()
            has_tokens = np.bincount(features.rows, minlength=len(texts)) > 0
            return pa.array(sigmoid(features.times(weights) + bias) * has_tokens)

        return per_text(predict_proba, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        row = self.weights.tolist(), self.bias, list(self.accuracies.items())
        schema = "weights array<float>, bias double, accuracies map<string, double>"
        create_small_dataframe(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        weights, bias, accuracies = spark.read.parquet(path).first()
        return cls(np.array(weights, np.float32), bias, accuracies)


def _apply_labellers(
    tokenized: TokenizedTexts, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    signals = tokenized.signals()
    votes = np.column_stack([labeller(signals) for labeller in labellers.values()])
    return (votes * (signals.n_tokens[:, None] > 0)).astype(np.int8)


def fit_label_model(
    documents: DataFrame, labellers: Mapping[str, Labeller] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all documents."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(
            f"there are 1 to {MAX_LABELLERS} labellers, not {len(labellers)}"
        )

    def get_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_apply_labellers(TokenizedTexts(texts), labellers)),
            pa.list_(pa.int8()),
        )

    vote_counts = sorted(
        documents.select(per_text(get_votes, "array<byte>").alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([pattern for pattern, _ in vote_counts]).reshape(
        -1, len(labellers)
    )
    return LabelModel.fit(patterns, np.array([count for _, count in vote_counts]))


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample: SampleLimits = SampleLimits(),
    reg_param: float = REG_PARAM,
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on its posteriors for a bounded ``sample``."""
    label_model = fit_label_model(documents, labellers)
    batches = [
        (tokenized.features(), _apply_labellers(tokenized, labellers))
        for tokenized in map(
            TokenizedTexts,
            batch_by_bytes(
                sample.draw(documents)["text"].combine_chunks(), _TRAINING_BATCH_BYTES
            ),
        )
    ]
    # Release the memory Arrow retains for the sampled texts. Clear the batches below to avoid holding features twice.
    pa.default_memory_pool().release_unused()
    features = SparseMatrix.stack(batch_features for batch_features, _ in batches)
    targets = label_model.posterior(np.concatenate([votes for _, votes in batches]))
    batches.clear()
    scale = 1 / max(len(targets), 1)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(params) + params[-1]
        errors = scale * (sigmoid(logits) - targets)
        loss = scale * (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + reg_param / 2 * (params @ params)
        return (
            loss,
            np.append(features.transposed_times(errors, 2**FEATURE_BITS), errors.sum())
            + reg_param * params,
        )

    params = minimise(
        compute_loss_and_gradient, np.zeros(2**FEATURE_BITS + 1), _SCORER_STEPS
    )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist(), strict=True))
    return QualityModel(params[:-1].astype(np.float32), float(params[-1]), accuracies)


def with_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``quality_score`` (the probability that the text is good) and ``keep`` (score >= ``threshold``).

    Null, empty and blank texts score 0. Rows are scored independently, without truncation or a shuffle.
    Existing columns with the same names are overwritten.
    """
    return documents.withColumn("quality_score", model.score()).withColumn(
        "keep", F.col("quality_score") >= threshold
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``with_quality`` would mark as ``keep``, with the schema unchanged."""
    return documents.filter(model.score() >= threshold)
