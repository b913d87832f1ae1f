"""Tests for corpus statistics, summaries and profiling."""

from __future__ import annotations

from collections import Counter

from postlens.jobs import words
from postlens.operators import profile, vocabulary
from postlens.plans.archive import summarise_archive
from postlens.sources import tables
from tests import plain
from tests.tools import assert_rows_equal, make_df, post, get_fixture_dir


def test_describe_is_numerically_stable_for_large_ids(spark):
    posts = make_df(spark, (post(2**63 - offset) for offset in (1, 2, 3)))
    expected = [
        ("id", 3, 2.0**63, 1.0, 2**63 - 3, 2**63 - 1),
        ("user_id", 3, 1.0, 0.0, 1, 1),
    ]
    assert_rows_equal(profile.describe(posts), expected)


def test_describe_skips_nulls_and_needs_two_values_for_stddev(spark):
    df = make_df(spark, [{"score": 1.5}, {"score": None}], "score double")
    assert_rows_equal(profile.describe(df), [("score", 1, 1.5, None, 1.5, 1.5)])


def test_class_balance_indexes_label_zero_first_on_tie(spark):
    posts = make_df(spark, [post(1, has_media=True), post(2)])
    assert_rows_equal(
        profile.class_balance(posts),
        [(False, 1, 0.5, 0.0, 0.0), (True, 1, 0.5, 1.0, 1.0)],
    )


def test_class_balance_assigns_index_zero_to_single_label(spark):
    assert_rows_equal(
        profile.class_balance(make_df(spark, [post(1, has_media=True)])),
        [(True, 1, 1.0, 1.0, 0.0)],
    )


def test_summary_counts_all_posts_and_previews_twenty_untruncated(spark):
    archived = plain.read(get_fixture_dir("sf0.01"), "archived_posts")
    (summary,) = summarise_archive(spark, get_fixture_dir("sf0.01")).collect()
    assert summary.n_posts == len(archived)
    preview_counts = Counter(
        (row.id, row.user_id, row.text, row.has_media) for row in summary.preview
    )
    assert preview_counts.total() == 20
    assert preview_counts <= Counter(
        (row["id"], row["user_id"], row["text"], row["has_media"]) for row in archived
    )


def test_preview_preserves_edge_case_values(spark, awkward_dir):
    archived = tables.archived_posts(spark, awkward_dir)
    preview_df = profile.summarise(archived, fraction=1, n_shown=1_000).selectExpr(
        "inline(preview)"
    )
    assert_rows_equal(
        preview_df, archived.select("id", "user_id", "text", "location.*", "has_media")
    )


def test_summary_handles_empty_archive(spark, empty_dir):
    assert_rows_equal(summarise_archive(spark, empty_dir), [(0, [])])


def test_words_view_matches_word_counts(spark, awkward_dir):
    words.profile_corpus(spark, tables.path(awkward_dir, "posts"))
    view_counts = spark.sql("SELECT word, sum(cnt) AS c FROM words GROUP BY word")
    assert_rows_equal(
        view_counts, vocabulary.word_counts(tables.posts(spark, awkward_dir))
    )
