from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import quality, queries
from postlens.llm.quality import LabelModel, QualityModel
from postlens.llm.text_signals import FEATURE_BITS, TokenizedTexts
from postlens.llm.training import SampleLimits, minimise
from tests import tools
from tests.llm import corpus


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.prior, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.015
    )
    majority_vote_accuracy = np.mean(
        (votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == (true_labels[:, 0] > 0))
        > majority_vote_accuracy + 0.03
    )


def test_text_signals_match_hand_computed_values():
    signals = TokenizedTexts(
        pa.array(["go go go go on", " ", "BUY now!! #1 today."])
    ).signals()
    assert signals.n_tokens.tolist() == [5, 0, 4]
    assert signals.stutters.tolist() == [0.6, 0, 0]
    assert signals.echoes.tolist() == [0.2, 0, 0]
    assert signals.commonest.tolist() == [0.8, 0, 0.25]
    assert [ratio[2] for ratio in (signals.noisy, signals.capitals, signals.stops)] == [
        0.5,
        0.25,
        0.25,
    ]


def test_quality_scores_match_unseen_labels(spark):
    scores_df = queries.quality_scores(spark, tools.get_fixture_dir("sf0.01"))
    assert corpus.plan(scores_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in corpus.plan(scores_df)
    rows = corpus.collect_sorted(scores_df)
    labels = corpus.read_fixture_rows("labels")
    assert (
        np.mean([rows[label["doc_id"]].keep for label in labels if label["quality"]])
        > 0.99
    )
    assert (
        np.mean(
            [rows[label["doc_id"]].keep for label in labels if not label["quality"]]
        )
        < 0.05
    )


def test_model_save_and_load_preserves_scores(spark, tmp_path):
    model = QualityModel(
        np.random.default_rng(1).standard_normal(2**FEATURE_BITS, np.float32),
        0.5,
        {"symbols": 0.9},
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    documents_df = corpus.make_documents(spark, ["One two.", "x"])
    assert loaded_model.accuracies == model.accuracies
    tools.assert_rows_equal(
        quality.with_quality(documents_df, loaded_model),
        quality.with_quality(documents_df, model),
    )


def test_sampling_deduplicates_and_respects_row_and_byte_limits(spark):
    documents_df = corpus.make_documents(
        spark, ["copy"] * 500 + [f"{i:04}" for i in range(100)] + ["x" * 1_000]
    )
    row_limited, byte_limited = (
        limits.draw(documents_df)["text"].to_pylist()
        for limits in (SampleLimits(50, 800), SampleLimits(50, 82))
    )
    assert len(set(row_limited)) == 50 and byte_limited == row_limited[:20]


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimise(rosenbrock, np.array([-1.0, 2.0]), 200) == pytest.approx(
        [1, 1], abs=1e-4
    )
