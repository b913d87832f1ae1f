"""Model selection: comparison, cross-validation, learning curves and backtesting.

All functions take ``(id, text, label)`` examples. Each fit is a separate distributed job. Several run concurrently,
because an iterative fit leaves the cluster idle between iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import date
from itertools import product
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postlens.functions import clock
from postlens.models.classifiers import (
    LOGISTIC_PENALTY,
    fit_hashed,
    fit_logistic,
    fit_tree,
    hash_examples,
    majority_label,
)
from postlens.models.evaluation import confusion
from postlens.operators import sampling
from postlens.session import cached, create_small_dataframe

REG_PARAM_GRID = (0.001, 0.01, 0.1, 1.0)
SAMPLE_PERCENTS = (10, 25, 50, 100)
CONCURRENT_FITS = 4

Trial = TypeVar("Trial")
Outcome = TypeVar("Outcome")


def _run_trials(
    spark: SparkSession, run_trial: Callable[[Trial], Outcome], trials: Sequence[Trial]
) -> list[Outcome]:
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), trial)
            for trial in trials
        ]
        return [future.result() for future in futures]


def _evaluate_logistic(
    hashed: DataFrame,
    is_train: Column,
    is_test: Column,
    penalty: float = LOGISTIC_PENALTY,
) -> Row:
    return confusion(
        fit_hashed(hashed.filter(is_train), penalty).predict(hashed.filter(is_test))
    ).first()


def compare_models(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return confusion counts on ``test_df`` for the tree model, the logistic model and a majority-class baseline."""
    tree, logistic = _run_trials(
        train_df.sparkSession, lambda fit: fit(train_df), [fit_tree, fit_logistic]
    )

    def evaluate(model_name: str, predictions: DataFrame) -> DataFrame:
        return (
            confusion(predictions)
            .select(F.lit(model_name).alias("model"), "*")
            .drop("n_correct")
        )

    return (
        evaluate("tree", tree.score(test_df, "label"))
        .unionByName(evaluate("logistic", logistic.score(test_df, "label")))
        .unionByName(
            evaluate(
                "majority",
                test_df.withColumn("prediction", F.lit(majority_label(train_df))),
            )
        )
    )


def tune_reg_param(
    examples: DataFrame, penalties: Sequence[float] = REG_PARAM_GRID, n_folds: int = 3
) -> DataFrame:
    """Cross-validate the logistic model's penalty. ``best`` marks the most accurate; ties go to the largest penalty."""
    spark = examples.sparkSession
    trials = list(product(penalties, range(n_folds)))
    with cached(
        hash_examples(
            examples.select(
                "text", "label", sampling.assign_fold(n_folds).alias("fold")
            )
        )
    ) as hashed:

        def evaluate_fold(trial: tuple[float, int]) -> Row:
            penalty, fold = trial
            return _evaluate_logistic(
                hashed, F.col("fold") != fold, F.col("fold") == fold, penalty
            )

        fold_metrics = dict(
            zip(trials, _run_trials(spark, evaluate_fold, trials), strict=True)
        )

    def sum_over_folds(penalty: float, metric: str) -> int:
        return sum(fold_metrics[penalty, fold][metric] for fold in range(n_folds))

    best_penalty = max(
        penalties, key=lambda penalty: (sum_over_folds(penalty, "n_correct"), penalty)
    )
    rows = [
        (
            candidate,
            penalty,
            sum_over_folds(penalty, "n_scored"),
            sum_over_folds(penalty, "n_correct"),
        )
        for candidate, penalty in enumerate(penalties, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "candidate int, penalty double, n_scored bigint, n_correct bigint"
    ).withColumns(
        {
            "accuracy": F.try_divide("n_correct", "n_scored"),
            "best": F.col("penalty") == best_penalty,
        }
    )


def learning_curve(
    train_df: DataFrame, test_df: DataFrame, percents: Sequence[int] = SAMPLE_PERCENTS
) -> DataFrame:
    """Return the tree model's accuracy on ``test_df`` when trained on nested samples of increasing size."""
    spark = train_df.sparkSession

    def evaluate_sample(percent: int) -> tuple:
        sample = sampling.sample_rows(
            train_df.select("id", "text", "label"), percent / 100, sampling.SEED
        )
        # Cache the sample: sampling shuffles the whole corpus, and a fit reads its input several times.
        with cached(sample) if percent < 100 else nullcontext():
            n_train, tree = sample.count(), fit_tree(sample)
        metrics = confusion(tree.score(test_df, "label")).first()
        return (
            percent,
            n_train,
            metrics.n_scored,
            metrics.n_media,
            metrics.n_correct,
            metrics.accuracy,
        )

    schema = "sample_pct int, n_train bigint, n_scored bigint, n_media bigint, n_correct bigint, accuracy double"
    return create_small_dataframe(
        spark, _run_trials(spark, evaluate_sample, percents), schema
    )


def _get_backtest_days(examples: DataFrame) -> list[tuple[date, int]]:
    """Return ``(day, n_train)`` for each day whose training set (all earlier days) contains both labels."""
    daily_counts = (
        examples.groupBy("post_day")
        .agg(F.count("*"), F.count_if(F.col("label") == 1))
        .collect()
    )
    backtest_days = []
    rows_before = 0
    media_before = 0
    for day, n_rows, n_media in sorted(daily_counts):
        if 0 < media_before < rows_before:
            backtest_days.append((day, rows_before))
        rows_before = rows_before + n_rows
        media_before = media_before + n_media
    return backtest_days


def daily_backtest(examples: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: score each UTC day of ``ts`` with a logistic model trained on earlier days."""
    spark = examples.sparkSession
    with_day = examples.filter(F.col("ts").isNotNull()).select(
        "text", "label", clock.utc_day("ts").alias("post_day")
    )
    with cached(hash_examples(with_day)) as hashed:

        def evaluate_day(trial: tuple[date, int]) -> tuple:
            day, n_train = trial
            metrics = _evaluate_logistic(
                hashed, F.col("post_day") < day, F.col("post_day") == day
            )
            return (
                day,
                n_train,
                metrics.n_scored,
                metrics.n_media,
                metrics.n_correct,
                metrics.accuracy,
            )

        rows = _run_trials(spark, evaluate_day, _get_backtest_days(hashed))
    schema = "post_day date, n_train bigint, n_scored bigint, n_media bigint, n_correct bigint, accuracy double"
    return create_small_dataframe(spark, rows, schema)
