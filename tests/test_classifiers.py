"""Tests for training, persisting and evaluating the media classifiers on small, easily separable datasets."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from postlens.models import explain, selection
from postlens.models.classifiers import (
    MediaModel,
    fit_hashed,
    fit_logistic,
    fit_tree,
    hash_examples,
)
from postlens.models.word_vectors import WordVectors
from postlens.operators import records
from postlens.sources import tables
from tests import awkward
from tests.tools import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    post,
    settings,
    get_fixture_dir,
)

parametrize_models = pytest.mark.parametrize("fit", [fit_tree, fit_logistic])


def make_examples(spark, n_media: int, n_text_only: int):
    posts = [post(1, "look at this photo", has_media=True)] * n_media + [
        post(2, "just some words")
    ] * n_text_only
    return records.with_label(make_df(spark, posts))


def make_text_df(spark, *texts):
    return make_df(spark, ({"text": text} for text in texts), "text string")


@parametrize_models
@pytest.mark.parametrize(("n_media", "n_plain"), [(10, 30), (30, 10), (20, 20)])
def test_predictions_match_labels_regardless_of_class_balance(
    spark, fit, n_media, n_plain
):
    scored = fit(make_examples(spark, n_media, n_plain)).score(
        make_text_df(spark, "LOOK at this Photo", "just some words")
    )
    predictions = scored.select("text", F.col("probability") > 0.5, "prediction")
    assert_rows_equal(
        predictions,
        [("LOOK at this Photo", True, 1.0), ("just some words", False, 0.0)],
    )


@pytest.mark.parametrize(
    ("n_media", "n_plain", "media_index"), [(1, 2, 1.0), (2, 1, 0.0), (2, 2, 1.0)]
)
def test_tree_indexes_labels_by_frequency(spark, n_media, n_plain, media_index):
    examples = make_examples(spark, n_media, n_plain)
    indexed = (
        fit_tree(examples)
        .with_indexed_label(examples)
        .select("label", "indexed_label")
        .distinct()
    )
    assert_rows_equal(indexed, [(1.0, media_index), (0.0, 1 - media_index)])


@parametrize_models
@pytest.mark.parametrize(
    ("n_media", "n_plain", "answer"), [(5, 0, 1.0), (0, 5, 0.0), (0, 0, 0.0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, fit, n_media, n_plain, answer
):
    scored = fit(make_examples(spark, n_media, n_plain)).score(
        make_text_df(spark, "anything", None)
    )
    assert_rows_equal(scored.drop("text"), [(answer, answer)] * 2)


def test_save_overwrites_existing_model_and_preserves_predictions(spark, tmp_path):
    corpus = records.with_label(tables.posts(spark, get_fixture_dir("sf0.001")))
    unlabelled = corpus.select("text").union(make_text_df(spark, *awkward.TEXTS))
    for model in (
        fit_tree(corpus, max_core=100),
        fit_tree(corpus),
        fit_logistic(corpus),
    ):
        model.save(str(tmp_path))
        assert_rows_equal(
            MediaModel.load(spark, str(tmp_path)).score(unlabelled),
            model.score(unlabelled),
        )


@pytest.mark.parametrize(
    ("fit", "answer"), [(fit_tree, "predicted_label"), (fit_logistic, "prediction")]
)
def test_saved_model_scores_raw_text_as_standard_pipeline_model(
    spark, tmp_path, fit, answer
):
    fit(make_examples(spark, 30, 10)).save(str(tmp_path))
    scored = PipelineModel.load(str(tmp_path)).transform(
        make_text_df(spark, "LOOK at this Photo", "just some words")
    )
    predictions = scored.select("text", F.col(answer).cast("double"))
    assert_rows_equal(
        predictions, [("LOOK at this Photo", 1.0), ("just some words", 0.0)]
    )


def test_failed_save_preserves_existing_model(spark, tmp_path, monkeypatch):
    def failing_save(vectors, path):
        raise OSError("simulated crash")

    model = fit_tree(make_examples(spark, 5, 5))
    path = str(tmp_path / "model")
    model.save(path)
    monkeypatch.setattr(WordVectors, "save", failing_save)
    with pytest.raises(OSError, match="simulated"):
        model.save(path)
    assert (
        MediaModel.load(spark, path)
        .score(make_text_df(spark, "look at this photo"))
        .first()
        .prediction
        == 1
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["model"]


def test_tree_is_independent_of_input_partitioning(spark, tmp_path):
    # Above 10,000 rows, Spark computes split thresholds from a sample.
    posts = tables.posts(spark, get_fixture_dir("sf0.01"))
    corpus = records.with_label(posts.union(posts.withColumn("id", -F.col("id"))))

    def fit_tree_rules(n_files: int) -> list[str]:
        corpus.repartition(n_files).write.parquet(str(tmp_path / str(n_files)))
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_files + 1)}):
            return fit_tree(
                spark.read.parquet(str(tmp_path / str(n_files)))
            ).classifier.toDebugString.splitlines()[1:]

    assert fit_tree_rules(1) == fit_tree_rules(8)


def test_scoring_succeeds_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        fit_logistic(make_examples(spark, 2, 2))
        .score(make_text_df(spark, "photo"))
        .first()
        .prediction
        == 1
    )


def test_training_does_not_leak_cached_rdds(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    selection.compare_models(
        make_examples(spark, 3, 4), make_examples(spark, 1, 1)
    ).collect()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_term_weight_equals_change_in_log_odds(spark):
    examples = make_examples(spark, 20, 30)
    model = fit_logistic(examples)
    weights = {
        row.term: row.weight for row in explain.term_weights(model, examples).collect()
    }
    scored = model.score(make_text_df(spark, "some photo", "some photo photo"))
    log_odds = dict(
        scored.selectExpr("text", "ln(probability / (1 - probability))").collect()
    )
    assert log_odds["some photo photo"] - log_odds["some photo"] == pytest.approx(
        weights["photo"]
    )


def test_leaf_bounds_match_leaf_row_counts(spark):
    corpus = records.with_label(tables.posts(spark, get_fixture_dir("sf0.001")))
    model = fit_tree(corpus)
    vectors = [row.features for row in model.prepare(corpus).collect()]
    leaves = explain.leaf_report(model, corpus).collect()

    def is_within_bounds(leaf, vector) -> bool:
        bounds = zip(leaf.low, vector, leaf.high, strict=True)
        return all(
            (low is None or low < value) and (high is None or value <= high)
            for low, value, high in bounds
        )

    assert len(leaves) > 2
    assert [leaf.n_rows for leaf in leaves] == [
        sum(is_within_bounds(leaf, vector) for vector in vectors) for leaf in leaves
    ]


def test_backtest_excludes_scored_day_from_training(spark):
    def make_day_posts(
        day: int, media_text: str | None, plain_text: str, copies: int = 1
    ) -> list[dict]:
        media_posts = (
            [post(1, media_text, has_media=True, ts=timestamp_at(86_400 * day))]
            if media_text
            else []
        )
        return [
            *media_posts,
            post(2, plain_text, ts=timestamp_at(86_400 * day)),
        ] * copies

    posts = (
        make_day_posts(0, None, "b")
        + make_day_posts(1, "a", "b")
        + make_day_posts(2, "a", "b")
        + make_day_posts(5, "b", "a", copies=50)
        + [post(3, "a")]
    )
    result = selection.daily_backtest(records.with_label(make_df(spark, posts)))
    assert_rows_equal(
        result,
        [
            (timestamp_at(86_400 * 2).date(), 3, 2, 1, 2, 1.0),
            (timestamp_at(86_400 * 5).date(), 5, 100, 50, 0, 0.0),
        ],
    )


def test_cross_validation_does_not_leak_ids_across_folds(spark):
    unlearnable_posts = [
        post(post_id, f"word{post_id}", has_media=post_id % 2 == 0)
        for post_id in range(60)
    ] * 3
    result = selection.tune_reg_param(
        records.with_label(make_df(spark, unlearnable_posts)), penalties=[0.001]
    ).first()
    assert result.n_scored == 180
    assert result.accuracy <= 0.6


def test_training_on_small_subset_preserves_scan_parallelism(spark):
    @F.udf("boolean")
    def is_in_subset(row_id):
        if TaskContext.get().partitionId() != row_id // 100:
            raise ValueError("one task scans several partitions")
        return row_id % 100 < 10

    text_expr = "IF(id % 2 = 1, 'photo', 'words') AS text"
    examples = spark.range(0, 400, numPartitions=4).selectExpr(
        "id", text_expr, "double(id % 2) AS label"
    )
    model = fit_hashed(hash_examples(examples).filter(is_in_subset("id")))
    scored = model.score(make_text_df(spark, "photo", "words"))
    assert_rows_equal(
        scored.select("text", "prediction"), [("photo", 1.0), ("words", 0.0)]
    )
