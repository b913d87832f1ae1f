"""Train, evaluate, explain and apply the models that predict media from text."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import sql, training
from postlens.models import evaluation, explain, locator, selection
from postlens.models.classifiers import MediaModel, fit_logistic, fit_tree
from postlens.operators import records
from postlens.operators.density import with_geohash
from postlens.session import work_dir
from postlens.sources import tables
from postlens.streaming import scoring


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.with_label(tables.posts(spark, data_dir))


def _load_labelled_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.with_label(records.to_posts(tables.statuses(spark, data_dir)))


def _save_model(spark: SparkSession, model: MediaModel) -> str:
    path = work_dir(spark, "model")
    model.save(path)
    return path


def train_media_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors and a decision tree on 70% of the ids, save them, and score the held-out 30%."""
    trained = training.train_tree(
        spark, tables.path(data_dir, "posts"), 1.0, work_dir(spark, "model")
    )
    indexed = trained.model.with_indexed_label(
        trained.all_predictions("id", "label", "held_out")
    )
    return indexed.selectExpr(
        "id", "label", "held_out", "indexed_label", "prediction AS predicted_label"
    )


def tree_held_out_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out posts that the tree model classifies correctly, with their text for inspection."""
    return evaluation.correct(
        training.train_tree(
            spark, tables.path(data_dir, "posts")
        ).held_out_predictions()
    )


def tree_held_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out posts that the tree model misclassifies, with their text for error analysis."""
    return evaluation.incorrect(
        training.train_tree(
            spark, tables.path(data_dir, "posts")
        ).held_out_predictions()
    )


def tree_held_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree model's correct and incorrect counts, accuracy and test error on the held-out posts."""
    return training.train_tree(spark, tables.path(data_dir, "posts")).metrics()


def train_tree_on_shared_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the full corpus, train a decision tree on 70% of the ids, and score the held-out 30%."""
    trained = training.train_tree_on_shared_vectors(
        spark, tables.path(data_dir, "posts")
    )
    embedded = trained.all_features().withColumn("vector", vector_to_array("features"))
    return embedded.selectExpr(
        "id", "label", "vector", "held_out", "prediction AS predicted_label"
    )


def train_media_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on 90% of the ids and score the held-out 10%."""
    trained = training.train_logistic(spark, tables.path(data_dir, "posts"))
    return trained.all_predictions("id", "text", "label", "held_out")


def score_archive_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a tree model trained on the full corpus, reload it, and score every archived post."""
    model_path = _save_model(spark, fit_tree(_corpus(spark, data_dir)))
    archive = tables.path(data_dir, "archived_posts")
    scored = records.with_label(
        training.score_archive(
            spark, model_path, archive, "id", "window_end_ms", "has_media"
        )
    )
    return scored.selectExpr(
        "id", "window_end_ms", "label", "probability", "prediction AS predicted_label"
    )


def tree_leaf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree model on the full corpus and report each leaf's rule, post count, prediction and accuracy."""
    corpus = _corpus(spark, data_dir)
    return explain.leaf_report(fit_tree(corpus), corpus)


def logistic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's coefficient for each term that appears in at least 20 posts."""
    corpus = _corpus(spark, data_dir)
    return explain.term_weights(fit_logistic(corpus), corpus, min_posts=20)


def compare_media_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tree, logistic and constant baseline models on the corpus and evaluate them on the statuses."""
    return selection.compare_models(
        _corpus(spark, data_dir), _load_labelled_statuses(spark, data_dir)
    )


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regularisation strengths for the logistic model using three-fold cross-validation."""
    return selection.tune_reg_param(_corpus(spark, data_dir))


def tree_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's accuracy on the statuses when trained on 10, 25, 50 and 100% of the corpus."""
    return selection.learning_curve(
        _corpus(spark, data_dir), _load_labelled_statuses(spark, data_dir)
    )


def logistic_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's precision and recall on the statuses at thresholds from 0 to 100%."""
    return evaluation.threshold_curve(
        fit_logistic(_corpus(spark, data_dir)).score(
            _load_labelled_statuses(spark, data_dir)
        )
    )


def logistic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's calibration curve on the statuses, using 10% probability bins."""
    return evaluation.calibration(
        fit_logistic(_corpus(spark, data_dir)).score(
            _load_labelled_statuses(spark, data_dir)
        )
    )


def accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tree model on the statuses per length-2 geohash cell."""
    return evaluation.accuracy_by_cell(
        fit_tree(_corpus(spark, data_dir)), _load_labelled_statuses(spark, data_dir), 2
    )


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining of the logistic model and return its accuracy per day."""
    return selection.daily_backtest(_corpus(spark, data_dir))


def classify_live_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree model's accuracy on a 30% stream sample, per five-minute arrival-time window."""
    model_path = work_dir(spark, "model")
    output = work_dir(spark, "live-accuracy")
    training.train_tree(spark, tables.path(data_dir, "posts"), 1.0, model_path)
    statuses = tables.status_stream(spark, data_dir)
    scoring.start_live_accuracy(
        statuses, model_path, output, drain=True
    ).awaitTermination()
    return scoring.read_live_accuracy(spark, output)


def stream_score_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every status in the stream with a saved logistic model and return the stored predictions."""
    model_path = _save_model(spark, fit_logistic(_corpus(spark, data_dir)))
    output = work_dir(spark, "predictions")
    statuses = tables.status_stream(spark, data_dir)
    scoring.start_predictions(
        statuses, model_path, output, drain=True
    ).awaitTermination()
    return scoring.read_predictions(spark, output)


def sql_over_cells_and_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query post counts and the saved tree model's held-out accuracy per length-3 geohash cell in Spark SQL."""
    corpus_path = tables.path(data_dir, "posts")
    model_path = work_dir(spark, "model")
    training.train_tree(spark, corpus_path, 1.0, model_path)
    statement = """
        SELECT geohash, c, 100 * c / (SELECT count(*) FROM posts) AS p, n_media, n_held_out, n_held_out_media,
               n_correct, try_divide(n_correct, n_held_out) AS accuracy
        FROM (SELECT coalesce(geohash, 'none') AS geohash, count(*) AS c, count_if(has_media) AS n_media,
                     count_if(held_out) AS n_held_out, count_if(held_out AND has_media) AS n_held_out_media,
                     count_if(held_out AND predicted_label = label) AS n_correct
              FROM predictions GROUP BY 1)"""
    return sql.run_query(spark, corpus_path, statement, model_path, length=3)


def locate_statuses_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each status's length-2 geohash cell from its text, and include the true cell if it is geotagged."""
    location_model = locator.fit_location_model(tables.posts(spark, data_dir), 2)
    statuses = with_geohash(tables.statuses(spark, data_dir), 2, "geo_location")
    return location_model.locate(
        statuses.selectExpr("id", "received_at", "geohash AS true_cell", "text")
    )
