"""Classifier explanations: leaf rules and term weights, with statistics from the training posts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.models.classifiers import MediaModel
from postlens.operators.terms import media_counts
from postlens.operators.totals import global_aggregate
from postlens.session import freeze, create_small_dataframe

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")

Bounds = list[float | None]


class LeafRule(NamedTuple):
    """The per-feature bounds ``low < value <= high`` that define a leaf. None means unbounded."""

    depth: int
    low: Bounds
    high: Bounds


def extract_leaf_rules(tree: DecisionTreeClassificationModel) -> list[LeafRule]:
    """Return the rule for each leaf, ordered by leaf index."""
    # The debug string lists nodes in preorder: each 'If' is followed by its left and then its right subtree.
    nodes = iter(
        line
        for line in map(str.strip, tree.toDebugString.splitlines())
        if line.startswith(("If", "Predict"))
    )

    def traverse(rule: LeafRule) -> Iterator[LeafRule]:
        split = _SPLIT_PATTERN.match(next(nodes))
        if split is None:
            yield rule
            return
        low, high = list(rule.low), list(rule.high)
        low[int(split[1])] = high[int(split[1])] = float(split[2])
        yield from traverse(LeafRule(rule.depth + 1, rule.low, high))
        yield from traverse(LeafRule(rule.depth + 1, low, rule.high))

    unbounded: Bounds = [None] * tree.numFeatures
    return list(traverse(LeafRule(0, unbounded, unbounded)))


def leaf_report(model: MediaModel, examples: DataFrame) -> DataFrame:
    """Return the rule, row counts, predicted label and accuracy of each leaf reached by ``examples``."""
    tree = model.classifier
    predictions = tree.transform(
        model.prepare(examples, "label"), {tree.leafCol: "leaf"}
    )
    predicted_label = (F.col("prediction") == model.media_index).cast("double")
    leaf_stats = freeze(
        predictions.groupBy(
            F.col("leaf").cast("int").alias("leaf"),
            predicted_label.alias("predicted_label"),
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_media"),
            F.avg((F.col("label") == predicted_label).cast("double")).alias("accuracy"),
        )
    )
    rules = create_small_dataframe(
        examples.sparkSession,
        [
            (leaf_index, *rule)
            for leaf_index, rule in enumerate(extract_leaf_rules(tree))
        ],
        "leaf int, depth int, low array<double>, high array<double>",
    )
    return rules.join(leaf_stats, "leaf").select(
        *rules.columns,
        "n_rows",
        "n_media",
        "predicted_label",
        "accuracy",
        global_aggregate(leaf_stats, F.sum("n_rows")).alias("total_rows"),
        global_aggregate(leaf_stats, F.sum("n_media")).alias("total_media"),
    )


def term_weights(model: MediaModel, posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Return each frequent term with its logistic regression weight: the change in log-odds per occurrence.

    Feature hashing is not invertible, so each term is scored as a standalone post and the intercept is subtracted.
    """
    terms = media_counts(posts, min_posts)
    scored = model.pipeline.transform(terms.withColumn("text", F.col("term")))
    weight = vector_to_array("rawPrediction")[1] - model.classifier.intercept
    # A model trained on a single class has no weights and an infinite intercept, which yields NaN here.
    return scored.select(*terms.columns, F.nanvl(weight, F.lit(0.0)).alias("weight"))
