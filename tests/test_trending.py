"""Tests that trending terms count each author once, regardless of how posts are shuffled."""

from __future__ import annotations

import re
from datetime import date

import pytest

from postlens.operators import terms
from postlens.plans import words
from tests.tools import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    post,
    run_sql,
    get_fixture_dir,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def get_shuffle_row_counts(df) -> list[int]:
    """Run the query and return the number of rows written by each shuffle."""

    def collect_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_counts + [
            n
            for i in range(node.children().size())
            for n in collect_counts(node.children().apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())


def test_shuffles_one_row_per_text_not_per_term(spark, tmp_path):
    long_text = " ".join(f"term{i}" for i in range(20))
    data_dir = write_tables(
        tmp_path,
        posts=[
            post(user, long_text, user_id=user, ts=timestamp_at(0))
            for user in range(500)
        ],
    )
    assert max(get_shuffle_row_counts(words.trending_terms(spark, data_dir))) == 500


def test_high_volume_author_texts_are_not_shuffled(spark, tmp_path):
    posts = [
        post(i, f"wind {i % 7} rain {i % 11}", ts=timestamp_at(i)) for i in range(2_000)
    ]
    posts += [post(user, "rain", user_id=user, ts=timestamp_at(0)) for user in (2, 3)]
    assert (
        max(
            get_shuffle_row_counts(
                words.trending_terms(spark, write_tables(tmp_path, posts=posts))
            )
        )
        < 20
    )


def test_hot_key_broadcast_is_bounded(spark):
    plan = (
        words.trending_terms(spark, get_fixture_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) == {
        "TakeOrderedAndProject"
    }


@pytest.mark.parametrize(
    ("busy_posts", "max_busy_days"), [(0, 10_000), (1, 10_000), (1, 5)]
)
def test_result_is_independent_of_hot_key_thresholds(
    spark, monkeypatch, busy_posts, max_busy_days
):
    monkeypatch.setattr(terms, "BUSY_POSTS", busy_posts)
    monkeypatch.setattr(terms, "MAX_BUSY_DAYS", max_busy_days)
    data_dir = get_fixture_dir("sf0.001")
    assert_rows_equal(
        words.trending_terms(spark, data_dir),
        run_sql(words.TRENDING_TERMS_SQL, data_dir),
    )


@pytest.mark.parametrize("n_copies", [2, 300])
def test_handles_nulls_duplicates_and_text_boundaries(spark, like_a_cluster, n_copies):
    # Sigma's lowercase form depends on its position in the word, which exposes texts concatenated without a separator.
    user_texts = [
        (1, "ΟΔΟΣ"),
        (1, "Σα\tσα"),
        (1, "σα"),
        (1, None),
        (2, "οδος"),
        (3, None),
        (4, ""),
        (5, " "),
        (None, "σα x"),
    ]
    posts = [
        post(1, text, user_id=user, ts=timestamp_at(SECONDS_PER_DAY - 1))
        for user, text in user_texts
    ] * n_copies
    posts += [post(1, "σα", user_id=6)] * n_copies + [
        post(1, "σα", user_id=user, ts=timestamp_at(SECONDS_PER_DAY)) for user in (1, 2)
    ]
    assert_rows_equal(
        terms.find_trending_terms(make_df(spark, posts), min_users=0),
        [
            (date(2024, 1, 1), 1, "οδος", 2, 0, 3.0),
            (date(2024, 1, 1), 2, "σα", 1, 0, 2.0),
            (date(2024, 1, 2), 1, "σα", 2, 1, 1.5),
        ],
    )
