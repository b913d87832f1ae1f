"""Check that model queries account for every input row and beat the majority-class baseline on realistic data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pytest

from postlens.plans import catalog, corpus, models
from tests import plain
from tests.tools import assert_rows_equal, to_sorted_tuples, get_fixture_dir


@dataclass
class FixtureDataset:
    """A test data directory whose tables are exposed as lists of dicts."""

    folder: str
    is_learnable: bool

    @cached_property
    def posts(self) -> list[dict]:
        return plain.read(self.folder, "posts")

    @cached_property
    def statuses(self) -> list[dict]:
        return [
            row | {"has_media": bool(row["media_entities"])}
            for row in plain.read(self.folder, "statuses")
        ]

    def assert_has_learned(self, n_correct: float, n_scored: int) -> None:
        assert 0 <= n_correct <= n_scored
        if self.is_learnable:
            assert (
                n_correct / n_scored
                > plain.majority_share([row["has_media"] for row in self.posts]) + 0.1
            )


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def data(request, awkward_dir) -> FixtureDataset:
    return (
        FixtureDataset(get_fixture_dir("sf0.01"), True)
        if request.param == "supplied"
        else FixtureDataset(awkward_dir, False)
    )


def count_posts_and_media(rows: list[dict]) -> tuple[int, int]:
    return len(rows), sum(row["has_media"] for row in rows)


def count_posts_and_media_by(rows: list[dict], key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return {
        key: count_posts_and_media(group)
        for key, group in groups.items()
        if key is not None
    }


def assert_same_labelled_ids(result: list, source: list[dict]) -> None:
    assert sorted((row.id, row.label) for row in result) == sorted(
        (row["id"], row["has_media"]) for row in source
    )


@pytest.mark.parametrize(
    ("query", "share"),
    [
        (models.train_media_tree, 0.3),
        (models.train_tree_on_shared_vectors, 0.3),
        (models.train_media_logistic, 0.1),
    ],
)
def test_training_queries_predict_only_held_out_ids(spark, data, query, share):
    rows = query(spark, data.folder).collect()
    assert_same_labelled_ids(rows, data.posts)
    held_out = [row for row in rows if row.held_out]
    held_out_ids = {row.id for row in held_out}
    training_ids = {row.id for row in rows if not row.held_out}
    n_ids = len(held_out_ids | training_ids)
    assert not held_out_ids & training_ids
    assert len(held_out_ids) == pytest.approx(share * n_ids, abs=2 * math.sqrt(n_ids))
    assert all((row[-1] is not None) == row.held_out for row in rows)
    data.assert_has_learned(
        sum(row[-1] == row.label for row in held_out), len(held_out)
    )


def test_misclassified_rows_match_confusion_matrix(spark, data):
    (metrics,) = models.tree_held_out_accuracy(spark, data.folder).collect()
    error_counts = Counter(
        (row.label, row.prediction)
        for row in models.tree_held_out_errors(spark, data.folder).collect()
    )
    assert error_counts == Counter({(1.0, 0.0): metrics.fn, (0.0, 1.0): metrics.fp})
    data.assert_has_learned(metrics.n_correct, metrics.n_scored)


def test_correct_and_misclassified_rows_cover_held_out_set(spark, data):
    correct = models.tree_held_out_hits(spark, data.folder)
    misclassified = models.tree_held_out_errors(spark, data.folder)
    assert correct.filter("label != prediction").isEmpty()
    held_out = (
        corpus.split_labelled_examples(spark, data.folder)
        .filter("split = 'test'")
        .drop("split")
    )
    assert_rows_equal(correct.union(misclassified).select(*held_out.columns), held_out)


def test_saved_model_scores_archive(spark, data):
    rows = models.score_archive_with_saved_model(spark, data.folder).collect()
    assert_same_labelled_ids(rows, plain.read(data.folder, "archived_posts"))
    assert len({row.probability for row in rows}) <= 32
    assert all(
        row.predicted_label == (row.probability > 0.5)
        for row in rows
        if row.probability != 0.5
    )
    data.assert_has_learned(
        sum(row.predicted_label == row.label for row in rows), len(rows)
    )


def test_leaf_counts_sum_to_corpus_totals(spark, data):
    leaves = models.tree_leaf_report(spark, data.folder).collect()
    assert sorted(leaf.leaf for leaf in leaves) == list(range(len(leaves)))
    assert sum(2**-leaf.depth for leaf in leaves) == 1
    totals = sum(leaf.n_rows for leaf in leaves), sum(leaf.n_media for leaf in leaves)
    assert (
        {(leaf.total_rows, leaf.total_media) for leaf in leaves}
        == {totals}
        == {count_posts_and_media(data.posts)}
    )
    for leaf in leaves:
        n_correct = leaf.n_media if leaf.predicted_label else leaf.n_rows - leaf.n_media
        assert 0.5 <= leaf.accuracy == pytest.approx(n_correct / leaf.n_rows)
    data.assert_has_learned(
        sum(leaf.accuracy * leaf.n_rows for leaf in leaves), len(data.posts)
    )


def test_term_weights_correlate_with_media_rate(spark, data):
    rows = models.logistic_term_weights(spark, data.folder).collect()
    doc_frequencies = Counter(
        term for row in data.posts for term in set(plain.terms(row["text"]))
    )
    assert sorted(row[:2] for row in rows) == sorted(
        entry for entry in doc_frequencies.items() if entry[1] >= 20
    )
    assert all(math.isfinite(row.weight) for row in rows)
    if data.is_learnable:
        assert (
            np.corrcoef(
                [row.weight for row in rows],
                [row.n_media / row.n_posts for row in rows],
            )[0, 1]
            > 0.5
        )


def test_model_comparison(spark, data):
    metrics_by_model = {
        row.model: row
        for row in models.compare_media_models(spark, data.folder).collect()
    }
    assert metrics_by_model.keys() == {"tree", "logistic", "majority"}
    for row in metrics_by_model.values():
        assert (
            (row.tp + row.fp + row.tn + row.fn, row.tp + row.fn)
            == row[1:3]
            == count_posts_and_media(data.statuses)
        )
    assert metrics_by_model["majority"].tp == metrics_by_model["majority"].fp == 0
    for name in ("tree", "logistic"):
        data.assert_has_learned(
            metrics_by_model[name].tp + metrics_by_model[name].tn,
            metrics_by_model[name].n_scored,
        )


def test_tuning_scores_every_row_once_per_candidate(spark, data):
    rows = sorted(models.tune_logistic_penalty(spark, data.folder).collect())
    assert [row[:3] for row in rows] == [
        (n, 10.0 ** (n - 4), len(data.posts)) for n in (1, 2, 3, 4)
    ]
    (best,) = (row for row in rows if row.best)
    assert best == max(rows, key=lambda row: (row.n_correct, row.penalty))
    data.assert_has_learned(best.n_correct, best.n_scored)


def test_tree_learning_curve(spark, data):
    rows = sorted(models.tree_learning_curve(spark, data.folder).collect())
    n = len(data.posts)
    assert [row.n_train for row in rows] == pytest.approx(
        [n / 10, n / 4, n / 2, n], abs=3 * math.sqrt(n)
    )
    assert rows[-1][:2] == (100, n)
    assert {(row.n_scored, row.n_media) for row in rows} == {
        count_posts_and_media(data.statuses)
    }
    data.assert_has_learned(rows[-1].n_correct, rows[-1].n_scored)


def test_logistic_threshold_curve(spark, data):
    rows = sorted(
        models.logistic_threshold_curve(spark, data.folder).collect(), reverse=True
    )
    n_rows, n_media = count_posts_and_media(data.statuses)
    true_positives = [0, *(row.tp for row in rows)]
    false_positives = [0, *(row.fp for row in rows)]
    assert [row.threshold_pct for row in rows] == list(range(100, -1, -5))
    assert (true_positives, false_positives) == (
        sorted(true_positives),
        sorted(false_positives),
    )
    assert (true_positives[-1], false_positives[-1]) == (n_media, n_rows - n_media)
    if data.is_learnable:
        assert (
            np.trapezoid(true_positives, false_positives)
            / (true_positives[-1] * false_positives[-1])
            > 0.8
        )


def test_logistic_calibration(spark, data):
    rows = sorted(models.logistic_calibration(spark, data.folder).collect())
    assert (
        sum(row.n_scored for row in rows),
        sum(row.n_media for row in rows),
    ) == count_posts_and_media(data.statuses)
    assert all(
        row.from_pct <= 100 * row.mean_probability <= row.from_pct + 10 for row in rows
    )
    if data.is_learnable:
        assert rows[0].media_rate < 0.2 < 0.8 < rows[-1].media_rate


def test_accuracy_by_region(spark, data):
    rows = models.accuracy_by_region(spark, data.folder).collect()
    geohashed_statuses = [
        row | {"cell": plain.geohash(row["geo_location"], 2)} for row in data.statuses
    ]
    assert {row.geohash: row[1:3] for row in rows} == count_posts_and_media_by(
        geohashed_statuses, lambda row: row["cell"]
    )
    assert all(
        row.accuracy
        == pytest.approx(1 - (row.n_missed + row.n_false_alarms) / row.n_scored)
        for row in rows
    )
    data.assert_has_learned(
        sum(row.accuracy * row.n_scored for row in rows),
        sum(row.n_scored for row in rows),
    )


def test_sql_aggregates_held_out_predictions_by_cell(spark, data):
    rows = models.sql_over_cells_and_predictions(spark, data.folder).collect()
    counts_by_cell = count_posts_and_media_by(
        data.posts, lambda row: plain.geohash(row["location"], 3) or "none"
    )
    assert {row.geohash: (row.c, row.n_media) for row in rows} == counts_by_cell
    assert sum(row.p for row in rows) == pytest.approx(100)
    (metrics,) = models.tree_held_out_accuracy(spark, data.folder).collect()
    totals = [
        sum(row[name] for row in rows)
        for name in ("n_held_out", "n_held_out_media", "n_correct")
    ]
    assert totals == [metrics.n_scored, metrics.n_media, metrics.n_correct]
    data.assert_has_learned(metrics.n_correct, metrics.n_scored)


def test_text_geolocation_beats_most_frequent_cell_baseline(spark, data):
    rows = models.locate_statuses_from_text(spark, data.folder).collect()
    assert Counter((row.id, row.true_cell) for row in rows) == Counter(
        (row["id"], plain.geohash(row["geo_location"], 2)) for row in data.statuses
    )
    assert {row.predicted_cell for row in rows} <= {
        plain.geohash(row["location"], 2) for row in data.posts
    } - {None}
    counts_by_cell = Counter(row.true_cell for row in rows if row.true_cell)
    n_correct = sum(row.true_cell == row.predicted_cell for row in rows)
    assert (
        not data.is_learnable
        or n_correct > max(counts_by_cell.values()) + 0.1 * counts_by_cell.total()
    )


def test_daily_backtest(spark, data):
    rows = models.daily_retrain_backtest(spark, data.folder).collect()
    counts_by_day = count_posts_and_media_by(
        data.posts, lambda row: row["ts"] and row["ts"].date()
    )
    training_counts = {
        day: count_posts_and_media(
            [row for row in data.posts if row["ts"] and row["ts"].date() < day]
        )
        for day in counts_by_day
    }
    eligible_days = [
        (day, n_rows)
        for day, (n_rows, n_media) in training_counts.items()
        if 0 < n_media < n_rows
    ]
    assert sorted(row[:2] for row in rows) == sorted(eligible_days)
    for row in rows:
        assert (row.n_scored, row.n_media) == counts_by_day[row.post_day]
        if row.n_train >= 3_000:
            data.assert_has_learned(row.n_correct, row.n_scored)


def test_live_accuracy(spark, data):
    rows = models.classify_live_statuses(spark, data.folder).collect()
    n = len(data.statuses)
    counts_by_window = count_posts_and_media_by(
        data.statuses, lambda row: (row["received_at"].timestamp() // 300 + 1) * 300_000
    )
    assert {row.window_end_ms: row[1:3] for row in rows} == counts_by_window
    assert all(
        row.n_scored <= row.n_statuses and (row.accuracy is None) == (row.n_scored == 0)
        for row in rows
    )
    assert sum(row.n_scored for row in rows) == pytest.approx(
        0.3 * n, abs=3 * math.sqrt(n)
    )
    data.assert_has_learned(
        sum(row.n_correct for row in rows), sum(row.n_scored for row in rows)
    )


def test_live_predictions(spark, data):
    rows = models.stream_score_statuses(spark, data.folder).collect()
    assert_same_labelled_ids(rows, data.statuses)
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    data.assert_has_learned(sum(row.prediction == row.label for row in rows), len(rows))


QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in catalog.get_queries().items()
    if not catalog.get_reference_sql(query)
}
EMPTY_INPUT_ROW_COUNTS = {
    "summarise_archive": 1,
    "tree_held_out_accuracy": 1,
    "compare_media_models": 3,
    "tune_logistic_penalty": 4,
    "tree_learning_curve": 4,
    "logistic_threshold_curve": 21,
}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_expected_row_count(spark, empty_dir, name):
    assert len(
        to_sorted_tuples(QUERIES_WITHOUT_SQL[name](spark, empty_dir))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
