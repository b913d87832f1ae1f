from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pytest

from postlens.llm import decontamination, documents, queries
from postlens.llm.decontamination import ContaminationConfig
from postlens.session import freeze, create_small_dataframe
from tests import tools
from tests.llm import corpus

QUESTION = [f"q{i}" for i in range(20)]
ITEMS = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[:13])),
    (2, "Élan vital"),
    (None, "an item that has no id"),
    (3, None),
    (4, " ?! "),
]
TEXTS = [
    "Before: " + ", ".join(QUESTION).upper() + "_after",
    " ".join(QUESTION[1:13]),
    " ".join(QUESTION[7:] + ["x"] * 247),
    " ".join(QUESTION[7:] + ["x"] * 248),
    "ÉLAN, VITAL! or élan vital or Élan vital",
    "An item that has no id",
    " ".join(reversed(QUESTION)),
    None,
]


@pytest.fixture(scope="module")
def report(spark):
    result_df = decontamination.with_contamination(
        corpus.make_documents(spark, TEXTS),
        create_small_dataframe(spark, ITEMS, corpus.ITEM_SCHEMA),
    )
    return [
        (
            row.n_words,
            row.n_hit,
            row.item_ids,
            list(map(tuple, row.passages)),
            row.contaminated,
        )
        for row in corpus.collect_sorted(result_df)
    ]


def test_matching_ignores_case_and_punctuation(report):
    assert report[0] == (22, 20, [9, 10], [(1, 21)], True)


def test_twelve_word_overlap_and_reordered_words_do_not_match(report):
    assert report[1] == (12, 0, [], [], False)
    assert report[6] == (20, 0, [], [], False)


def test_five_percent_contamination_threshold_is_inclusive(report):
    assert report[2] == (260, 13, [10], [(0, 13)], True)
    assert report[3] == (261, 13, [10], [(0, 13)], False)


def test_short_item_is_single_window_and_only_ascii_is_lowercased(report):
    assert report[4] == (8, 4, [2], [(0, 2), (6, 8)], True)


def test_handles_null_ids_and_null_texts(report):
    assert report[5] == (6, 6, [], [(0, 6)], True)
    assert report[7] == (0, 0, [], [], False)


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    # Synthetic input: control characters, spaces and non-ASCII letters, each placed around and between two words.
    characters = [
        *map(chr, range(256)),
        "\u0130",
        "\u2028",
        "\u212a",
        "\u3000",
        "\U0001f600",
    ]
    docs_df = corpus.make_documents(
        spark, [f"{char}Left{char}{char}RIGHT{char}" for char in characters]
    )
    result_df = decontamination.with_contamination(
        docs_df, create_small_dataframe(spark, [(1, "left right")], corpus.ITEM_SCHEMA)
    )
    expected = [
        (2, 2) if char.isascii() and not char.isalnum() else (1, 0)
        for char in characters
    ]
    assert [
        (row.n_words, row.n_hit) for row in corpus.collect_sorted(result_df)
    ] == expected


def test_handles_null_and_duplicate_ids_and_texts_without_words(spark):
    rows = [
        (None, "one two"),
        (None, None),
        (1, "one two"),
        (1, "one two"),
        (1, "onetwo Solo"),
        (2, ""),
        (3, " - "),
    ]
    result_df = decontamination.with_contamination(
        create_small_dataframe(spark, rows, "doc_id bigint, text string"),
        create_small_dataframe(
            spark, [(7, "one, two"), (8, "solo")], corpus.ITEM_SCHEMA
        ),
    )
    expected = [
        (None, 2, 2),
        (None, 0, 0),
        (1, 2, 2),
        (1, 2, 2),
        (1, 2, 1),
        (2, 0, 0),
        (3, 0, 0),
    ]
    tools.assert_rows_equal(result_df.select("doc_id", "n_words", "n_hit"), expected)


def test_prefilter_plan_avoids_regex_extraction_and_shingle_concatenation(
    spark, monkeypatch
):
    plans = []

    def freeze_spy(df):
        plans.append(corpus.plan(df))
        return freeze(df)

    monkeypatch.setattr(decontamination, "freeze", freeze_spy)
    decontamination.find_window_matches(
        corpus.make_documents(spark, TEXTS),
        create_small_dataframe(spark, ITEMS, corpus.ITEM_SCHEMA),
    )
    assert plans and not re.findall(
        r"regexp_extract_all|xxhash64\(concat_ws", "".join(plans)
    )


@pytest.mark.parametrize("containment, needed", [(1.0, 5), (0.6, 3)])
def test_prefix_filter_has_no_false_negatives(
    spark, like_a_cluster, containment, needed
):
    rng = random.Random(containment)
    items, texts = (
        [rng.choices("abc", k=rng.randint(6, 30)) for _ in range(n)] for n in (4, 40)
    )
    matches_df = decontamination.find_window_matches(
        corpus.make_documents(spark, [" ".join(text) for text in texts]),
        create_small_dataframe(
            spark,
            [(i, " ".join(item)) for i, item in enumerate(items)],
            corpus.ITEM_SCHEMA,
        ),
        ContaminationConfig(window_words=6, shingle_words=2, containment=containment),
    )
    expected = {
        (doc_id, item_id, start)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for start in range(len(text) - 5)
        for item_start in range(len(item) - 5)
        if sum(
            text[start + i : start + i + 2] == item[item_start + i : item_start + i + 2]
            for i in range(5)
        )
        >= needed
    }
    assert len(expected) > 20
    assert (
        set(map(tuple, matches_df.select("key.doc_id", "item_id", "start").collect()))
        == expected
    )


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = decontamination.drop_contaminated(
        corpus.make_documents(spark, TEXTS),
        create_small_dataframe(spark, [], corpus.ITEM_SCHEMA),
    )
    assert clean_df.count() == len(TEXTS)


@pytest.mark.parametrize(("max_keys", "is_shuffled"), [(4, False), (3, True)])
def test_shuffles_only_when_dropped_keys_exceed_broadcast_limit(
    spark, like_a_cluster, monkeypatch, max_keys, is_shuffled
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", max_keys)
    clean_df = decontamination.drop_contaminated(
        corpus.make_documents(spark, TEXTS),
        create_small_dataframe(spark, ITEMS, corpus.ITEM_SCHEMA),
    )
    assert ("hashpartitioning" in corpus.plan(clean_df)) == is_shuffled
    assert [row.doc_id for row in corpus.collect_sorted(clean_df)] == [1, 3, 6, 7]


def test_benchmark_overlap_query_matches_reference_sql(spark):
    data_dir = tools.get_fixture_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(queries.BENCHMARK_OVERLAP_SQL))
    assert any(expected["n_hit"].to_pylist())
    tools.assert_rows_equal(queries.benchmark_overlap(spark, data_dir), expected)
