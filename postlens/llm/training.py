"""Shared training utilities for the text classifiers: bounded sampling, sparse features and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.documents import text
from postlens.operators.sampling import SEED

# Matrix-vector products are computed in chunks to avoid copying the whole matrix.
_ENTRIES_PER_STEP = 2**15


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the sample used to fit a model in a single process."""

    max_rows: int = 10_000
    max_bytes: int = 2**25
    seed: int = SEED

    def draw(self, documents: DataFrame, labels: DataFrame | None = None) -> pa.Table:
        """Sample distinct, untruncated texts in seeded hash order until the row or byte limit is reached.

        If ``labels``, a ``(doc_id, label)`` table, is given, only labelled texts are sampled, each with its highest
        label. Texts larger than a sixteenth of ``max_bytes`` are skipped. Text outside the sample is never shuffled.
        """
        hashed = documents.select(
            "doc_id",
            text().alias("text"),
            F.xxhash64(F.lit(self.seed), text()).alias("lot"),
        )
        sizes = hashed.select("doc_id", "lot", F.octet_length("text").alias("bytes"))
        labelled = (
            sizes.withColumn("label", F.lit(0))
            if labels is None
            else sizes.join(labels.dropna(), "doc_id")
        )
        deduplicated = labelled.groupBy("lot").agg(
            F.max("bytes").alias("bytes"), F.max("label").alias("label")
        )
        candidates = (
            deduplicated.filter(F.col("bytes") <= self.max_bytes // 16)
            .orderBy("lot")
            .limit(self.max_rows)
        )
        running_totals = candidates.withColumn(
            "filled", F.sum("bytes").over(Window.orderBy("lot"))
        )
        sampled = running_totals.filter(F.col("filled") <= self.max_bytes).select(
            "lot", "label"
        )
        return (
            hashed.join(F.broadcast(sampled), "lot")
            .select("lot", "text", "label")
            .distinct()
            .toArrow()
            .sort_by("lot")
        )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def stack(cls, matrices: Iterable[SparseMatrix]) -> SparseMatrix:
        matrices = list(matrices)
        offsets = np.cumsum([0, *(matrix.n_rows for matrix in matrices)]).tolist()
        rows = np.concatenate(
            [
                matrix.rows + offset
                for matrix, offset in zip(matrices, offsets, strict=False)
            ]
        )
        columns = np.concatenate([m.columns for m in matrices])
        values = np.concatenate([m.values for m in matrices])
        return cls(rows, columns, values, offsets[-1])

    def _add_up(
        self,
        output_indices: np.ndarray,
        size: int,
        vector: np.ndarray,
        input_indices: np.ndarray,
    ) -> np.ndarray:
        totals = np.zeros(size)
        for start in range(0, len(self.values), _ENTRIES_PER_STEP):
            chunk = slice(start, start + _ENTRIES_PER_STEP)
            np.add.at(
                totals,
                output_indices[chunk],
                self.values[chunk] * vector.take(input_indices[chunk]),
            )
        return totals

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return self._add_up(self.rows, self.n_rows, weights, self.columns)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ row_weights``."""
        return self._add_up(self.columns, n_columns, row_weights, self.rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns the loss and its gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = direction * (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        for n_backtracks in range(40):
            step = direction / 2**n_backtracks
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        if not loss - new_loss > 1e-9 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        else:
            history.clear()
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
