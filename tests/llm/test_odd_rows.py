"""Edge-case tests for every document operator and pipeline stage."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import (
    decontamination,
    jaccard_join,
    mixing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    tables,
    token_counts,
    toxicity,
)
from postlens.session import create_small_dataframe
from tests import tools
from tests.llm import corpus

BENCHMARK_TEXT = corpus.generate_text(20, "item")
# The email address and the credential are fake test values.
LONG_TEXT = f"{corpus.generate_text(40_000, 'long')} {BENCHMARK_TEXT} ann@mail.test token=Zq8vN2kT5wXr7LpD dunderwit"
ROWS = [
    (1, None, "a"),
    (2, "", None),
    (None, corpus.generate_text(30, 1), "a"),
    (None, corpus.generate_text(30, 2), None),
    (3, LONG_TEXT, "b"),
    (4, corpus.generate_text(30, 4), "a"),
    (4, corpus.generate_text(30, 4), "a"),
    (4, BENCHMARK_TEXT, "a"),
    (5, corpus.generate_text(30, 4), "b"),
    *(
        (
            i,
            (
                f"{corpus.generate_text(30, i)} dunderwit"
                if i < 16
                else corpus.generate_text(30, i)
            ),
            "a",
        )
        for i in range(10, 40)
    ),
]
CONFLICTING_COLUMNS = """key row lot words width position shingle size origin weight target copies range place task shard slot kind
    start end span owner secrets redacted term personal_data sanitised node digest class_id n_links n_words n_hit
    contaminated n_tokens severity grade toxic label keep quality_score votes _key _piece _slice _block COUNT""".split()


def fit_toxicity(docs_df):
    labels_df = create_small_dataframe(
        docs_df.sparkSession,
        [(i, int(i < 16)) for i in range(10, 40)],
        "doc_id bigint, toxic int",
    )
    return toxicity.fit_from_binary_labels(docs_df, labels_df)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Per operator: (transform, check for a null or empty text, check that LONG_TEXT was processed to the end).
OPERATORS = {
    "decontamination": (
        lambda df, folder: decontamination.with_contamination(
            df, tables.benchmark(df.sparkSession, folder)
        ),
        lambda row: (row.n_words, row.n_hit, row.contaminated) == (0, 0, False),
        lambda row: row.n_hit == 20 and not row.contaminated,
    ),
    "mixing": (
        lambda df, _: mixing.with_copy_counts(df, mixing.assign_cyclic_weights(df)),
        lambda row: (row.size, row.copies) == (0, 0),
        lambda row: row.size == 40_023,
    ),
    "sharding": (
        lambda df, _: sharding.with_shards(df, 4).drop("slot"),
        lambda row: row.size == 8,
        lambda row: row.size == len(LONG_TEXT) + 8,
    ),
    "secrets": (
        lambda df, _: secret_scan.with_secrets(df),
        lambda row: row.secrets == [] and row.redacted == row.text,
        lambda row: row.redacted.endswith("token=[secret] dunderwit"),
    ),
    "personal data": (
        lambda df, _: personal_data.with_personal_data(
            df, personal_data.PiiPolicy(min_texts=2)
        ),
        lambda row: row.personal_data == [] and row.sanitised == row.text,
        lambda row: row.sanitised == LONG_TEXT.replace("ann@mail.test", "[email]"),
    ),
    "similarity": (
        lambda df, _: jaccard_join.with_similarity_classes(df),
        lambda row: (row.class_id, row.n_links) == (1, 1),
        lambda row: (row.class_id, row.n_links) == (3, 0),
    ),
    "tokens": (
        lambda df, _: token_counts.with_token_counts(df, tokenizer_file()),
        lambda row: (row.n_bytes, row.n_tokens) == (0, 0),
        lambda row: row.n_tokens > 40_000,
    ),
    "toxicity": (
        lambda df, _: toxicity.with_toxicity(df, fit_toxicity(df)),
        lambda row: row.grade == 0,
        lambda row: row.toxic,
    ),
    "quality": (
        lambda df, _: quality.with_quality(df, quality.fit_quality_model(df)),
        lambda row: (row.quality_score, row.keep) == (0, False),
        lambda row: row.keep,
    ),
}
NATIVE_OPERATORS = {"decontamination", "mixing", "sharding", "secrets", "personal data"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd")
    tools.write_parquet(
        path / "benchmark.parquet",
        [{"item_id": 1, "text": BENCHMARK_TEXT}],
        corpus.ITEM_SCHEMA,
    )
    return str(path)


@pytest.fixture(scope="module")
def odd(spark, folder):
    docs_df = create_small_dataframe(spark, ROWS, corpus.DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
    docs_df.repartition(2).write.parquet(f"{folder}/documents.parquet")
    return tables.documents(spark, folder)


def count_original_rows(rows) -> Counter:
    return Counter((row.doc_id, row.text, row.source) for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_handles_edge_cases(odd, folder, name):
    transform, check_empty_text, check_long_text = OPERATORS[name]
    result_df = transform(odd, folder)
    empty_result_df = transform(
        odd.drop(*CONFLICTING_COLUMNS).filter("doc_id < 0"), folder
    )
    rows = result_df.collect()
    assert count_original_rows(rows) == Counter(ROWS)
    assert all(check_empty_text(row) for row in rows if not row.text)
    assert all(check_long_text(row) for row in rows if row.doc_id == 3)
    first, second = (
        row for row in rows if row.doc_id == 4 and row.text != BENCHMARK_TEXT
    )
    assert first == second

    assert empty_result_df.collect() == [] and set(empty_result_df.dtypes) <= set(
        result_df.dtypes
    )
    passthrough_columns = (
        set(CONFLICTING_COLUMNS) - set(empty_result_df.columns) - {"slot"}
    )
    assert {row[column] for row in rows for column in passthrough_columns} == {"mine"}
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert name not in NATIVE_OPERATORS or "Python" not in corpus.plan(result_df)


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.filter_quality, [ROWS[0], ROWS[1]]),
        (corpus_pipeline.deduplicate, [ROWS[1], ROWS[6], ROWS[8]]),
        (corpus_pipeline.decontaminate, [ROWS[7]]),
    ],
    ids=["quality", "copies", "benchmark"],
)
def test_filter_stage_drops_only_expected_rows(spark, odd, folder, stage, dropped):
    result_df = stage(spark, odd, folder)
    rows = result_df.collect()
    assert result_df.dtypes == odd.dtypes and {
        row[column] for row in rows for column in CONFLICTING_COLUMNS
    } == {"mine"}
    assert count_original_rows(rows) == Counter(ROWS) - Counter(dropped)


def test_mixing_stage_preserves_schema_and_upsamples_small_sources_3x(
    spark, odd, folder
):
    mixed_df = corpus_pipeline.mix_sources(spark, odd, folder)
    assert mixed_df.dtypes == odd.dtypes
    small_source_rows = [row for row in ROWS if row[1] and row[2] != "b"]
    assert count_original_rows(
        row for row in mixed_df.collect() if row.source != "b"
    ) == Counter(small_source_rows * 3)


def test_sharding_stage_assigns_unique_slots_to_duplicate_rows(spark, odd, folder):
    rows = corpus_pipeline.shard(spark, odd, folder).collect()
    assert count_original_rows(rows) == Counter(ROWS) and len(
        {(row.shard, row.slot) for row in rows}
    ) == len(ROWS)
