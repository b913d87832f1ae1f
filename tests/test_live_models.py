"""Tests for streaming inference: restart recovery, incremental accuracy reports and model hot-swapping."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F

from postlens import schemas
from postlens.models.classifiers import fit_hashed, fit_logistic, fit_tree
from postlens.models.registry import ModelRegistry
from postlens.operators import records
from postlens.sources.feed import read_statuses, stream_statuses
from postlens.streaming import refresh, runner, scoring
from tests.failures import (
    crash_once_per_batch,
    write_landing_batches,
    drain_with_restarts,
)
from tests.tools import assert_rows_equal, make_df, post, status, nth_window_end

PHOTO = [{"id": 1}]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_df(
        spark,
        [post(1, "photo", has_media=True)] * 4
        + [post(2, "words")] * 8
        + [post(3, "words rare")],
    )


@pytest.fixture(scope="module")
def saved_tree(corpus, tmp_path_factory):
    model = fit_tree(records.with_label(corpus), max_core=2)
    path = str(tmp_path_factory.mktemp("model"))
    model.save(path)
    return model, path


@pytest.fixture
def landing(tmp_path) -> str:
    batches = [
        [status(1, 0, "photo", media_entities=PHOTO), status(2, 300, "rare words")],
        [status(3, 1, "words", media_entities=PHOTO)] * 3,
    ]
    return write_landing_batches(tmp_path / "landing", batches, schemas.STATUS)


def test_predictions_are_written_exactly_once_and_match_batch(
    spark, saved_tree, landing, tmp_path, monkeypatch
):
    (model, path), output = saved_tree, str(tmp_path / "output")
    crash_once_per_batch(monkeypatch)
    drain_with_restarts(
        lambda: scoring.start_predictions(
            stream_statuses(spark, landing, 1), path, output, drain=True
        )
    )
    batch_predictions = model.score(
        scoring.to_live_examples(read_statuses(spark, landing))
    ).drop("text")
    assert_rows_equal(scoring.read_predictions(spark, output), batch_predictions)


def test_accuracy_is_reported_per_batch_without_double_counting(
    spark, saved_tree, landing, tmp_path, monkeypatch
):
    output, reports = str(tmp_path / "output"), []
    options = {
        "fraction": 1.0,
        "report": lambda windows: reports.append(windows.collect()),
        "drain": True,
    }
    crash_once_per_batch(monkeypatch)
    statuses = stream_statuses(spark, landing, 1)
    drain_with_restarts(
        lambda: scoring.start_live_accuracy(statuses, saved_tree[1], output, **options)
    )
    reported_accuracy = [
        [(row.window_end_ms, row.accuracy) for row in report] for report in reports
    ]
    assert reported_accuracy == [
        [(nth_window_end(1), 1.0), (nth_window_end(2), 1.0)],
        [(nth_window_end(1), 0.25)],
    ]
    assert_rows_equal(
        scoring.read_live_accuracy(spark, output),
        [
            (nth_window_end(1), 4, 4, 4, 1, 0.25, 0.75),
            (nth_window_end(2), 1, 0, 1, 1, 1.0, 0.0),
        ],
    )


def test_sample_fraction_applies_to_duplicates_across_batches(
    spark, saved_tree, tmp_path
):
    batch = [
        status(status_id, 0, "photo", media_entities=PHOTO) for status_id in range(10)
    ]
    statuses = stream_statuses(
        spark,
        write_landing_batches(tmp_path / "landing", [batch, batch * 3], schemas.STATUS),
        1,
    )
    output = str(tmp_path / "output")
    scoring.start_live_accuracy(
        statuses, saved_tree[1], output, fraction=0.25, drain=True
    ).awaitTermination()
    assert_rows_equal(
        scoring.read_live_accuracy(spark, output),
        [(nth_window_end(1), 40, 40, 10, 10, 1.0, 0.0)],
    )


def make_unseen_vocabulary_statuses(first_id: int) -> list[dict]:
    """Return five media statuses whose text is not in the corpus vocabulary."""
    return [
        status(first_id + offset, first_id, "snap", media_entities=PHOTO)
        for offset in range(5)
    ]


def test_retrained_model_learns_new_vocabulary(spark, corpus, tmp_path):
    statuses = stream_statuses(
        spark,
        write_landing_batches(
            tmp_path / "landing",
            [make_unseen_vocabulary_statuses(0), make_unseen_vocabulary_statuses(10)],
            schemas.STATUS,
        ),
        1,
    )
    output = str(tmp_path / "output")
    refresh.start_refreshing_classifier(
        statuses, corpus, output, retrain_every=1, drain=True
    ).awaitTermination()
    report = refresh.accuracy_by_version(spark, output).select(
        "model_version", "n_scored", "accuracy"
    )
    assert_rows_equal(report, [(1, 5, 0.0), (2, 5, 1.0)])


def test_retraining_reads_stored_features_instead_of_corpus(spark, corpus, tmp_path):
    output = str(tmp_path / "output")
    unreadable_corpus = corpus.withColumn("text", F.raise_error("text").cast("string"))
    for first_id, posts in ((0, corpus), (10, unreadable_corpus)):
        statuses = stream_statuses(
            spark,
            write_landing_batches(
                tmp_path / "landing",
                [make_unseen_vocabulary_statuses(first_id)],
                schemas.STATUS,
            ),
        )
        refresh.start_refreshing_classifier(
            statuses, posts, output, retrain_every=1, drain=True
        ).awaitTermination()
    assert_rows_equal(
        refresh.accuracy_by_version(spark, output).select("model_version", "accuracy"),
        [(1, 0.0), (2, 1.0)],
    )


def test_model_swap_preserves_exactly_once_output_across_crashes(
    spark, corpus, tmp_path, monkeypatch
):
    statuses = stream_statuses(
        spark,
        write_landing_batches(
            tmp_path / "landing",
            [make_unseen_vocabulary_statuses(0), make_unseen_vocabulary_statuses(5)],
            schemas.STATUS,
        ),
        1,
    )
    output = str(tmp_path / "output")
    crash_once_per_batch(monkeypatch)
    options = {"retrain_every": 1, "drain": True}
    drain_with_restarts(
        lambda: refresh.start_refreshing_classifier(statuses, corpus, output, **options)
    )
    predictions = refresh.read_versioned_predictions(spark, output).select(
        "id", "model_version"
    )
    assert_rows_equal(
        predictions, [(status_id, 1 + status_id // 5) for status_id in range(10)]
    )


def test_background_retraining_does_not_block_scoring(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_INTERVAL", "50 milliseconds")
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    training_allowed = threading.Event()
    registry = ModelRegistry(spark, f"{output}/{refresh.MODELS}")
    registry.publish(fit_logistic(records.with_label(corpus)))

    def blocking_fit(features):
        training_allowed.wait(60)
        return fit_hashed(features)

    def write_and_process_batch(first_id: int) -> None:
        write_landing_batches(
            landing, [make_unseen_vocabulary_statuses(first_id)], schemas.STATUS
        )
        query.processAllAvailable()

    landing.mkdir()
    statuses = stream_statuses(spark, str(landing))
    query = refresh.start_refreshing_classifier(
        statuses, corpus, output, retrain_every=2, fit=blocking_fit
    )
    try:
        for first_id in (0, 10, 20):
            write_and_process_batch(first_id)
        training_allowed.set()
        deadline = time.monotonic() + 60
        while registry.latest_version() == 1 and time.monotonic() < deadline:
            time.sleep(0.1)
        write_and_process_batch(30)
    finally:
        training_allowed.set()
        query.stop()
    assert_rows_equal(
        refresh.accuracy_by_version(spark, output).select("model_version", "n_scored"),
        [(1, 15), (2, 5)],
    )


def test_registry_skips_incomplete_version(spark, saved_tree, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    (tmp_path / "version=9").mkdir()
    assert registry.latest_version() is None
    assert registry.publish(saved_tree[0]) == registry.latest_version() == 10
