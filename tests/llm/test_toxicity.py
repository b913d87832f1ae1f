from __future__ import annotations

import random

import numpy as np

from postlens.llm import queries, tables, toxicity
from postlens.session import create_small_dataframe
from tests import tools
from tests.llm import corpus

# Synthetic insults, indexed by toxicity grade.
INSULTS = [
    [],
    ["dunderwit", "mopsy"],
    ["grubnose", "slugpate"],
    ["vilemaw", "rotgullet"],
]


def test_ordinal_model_predicts_held_out_grades_after_save_and_load(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        " ".join(
            [corpus.generate_text(30, i), *rng.sample(INSULTS[i % 4], min(i % 4, 1))]
        )
        for i in range(480)
    ]
    texts += [
        corpus.generate_text(20_000, "long"),
        corpus.generate_text(20_000, "long") + " VILEMAW!",
        None,
    ]
    documents_df = corpus.make_documents(spark, texts)
    grades = [(i, i % 4) for i in range(400)] + [
        (0, None),
        (None, 3),
        (4, -1),
        (3, 0),
        (9_999, 3),
    ]
    fitted_model = toxicity.fit_ordinal_model(
        documents_df, create_small_dataframe(spark, grades, "doc_id bigint, grade int")
    )
    fitted_model.save(spark, str(tmp_path / "model"))
    loaded_model = toxicity.ToxicityModel.load(spark, str(tmp_path / "model"))
    held_out_rows = corpus.collect_sorted(
        toxicity.with_toxicity(documents_df, loaded_model)
    )[400:]

    assert (
        len(loaded_model.thresholds) == 3
        and (np.diff(loaded_model.thresholds) > 0).all()
    )
    expected = [i % 4 for i in range(80)] + [0, 3, 0]
    assert [row.grade for row in held_out_rows] == expected
    assert [row.toxic for row in held_out_rows] == [grade > 0 for grade in expected]
    assert (
        max(
            abs(row.severity - grade)
            for row, grade in zip(held_out_rows, expected, strict=True)
        )
        < 0.25
    )


def test_model_trained_on_binary_labels_detects_held_out_toxic_documents(spark):
    documents_df, labels_df = (
        read_table(spark, tools.get_fixture_dir("sf0.1"))
        for read_table in (tables.documents, tables.labels)
    )
    model = toxicity.fit_from_binary_labels(
        documents_df, labels_df.filter("doc_id % 4 > 0")
    )
    # Low-quality documents have often lost the words they were flagged for, so exclude them from evaluation.
    held_out_df = labels_df.filter("doc_id % 4 = 0 AND quality = 1").selectExpr(
        "doc_id", "toxic = 1 AS flagged"
    )
    rows = (
        toxicity.with_toxicity(documents_df.join(held_out_df, "doc_id"), model)
        .drop("text")
        .collect()
    )
    assert np.mean([row.toxic for row in rows if row.flagged]) > 0.93
    assert np.mean([row.toxic for row in rows if not row.flagged]) < 0.01
    assert {row.grade for row in rows} == {0, 1, 2, 3}


def test_toxicity_query_grades_every_document(spark):
    rows = corpus.collect_sorted(
        queries.toxicity_grades(spark, tools.get_fixture_dir("sf0.01"))
    )
    assert len(rows) == len(corpus.read_fixture_rows("documents"))
    assert (
        np.mean(
            [
                rows[row["doc_id"]].toxic == row["toxic"]
                for row in corpus.read_fixture_rows("labels")
            ]
        )
        > 0.92
    )
