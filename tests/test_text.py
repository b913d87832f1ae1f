"""Tests for extracting words, tokens, terms and hashtags from text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer

from postlens.functions import text
from postlens.models.features import N_HASHED_FEATURES, with_hashed_counts, with_tokens
from tests import awkward, plain
from tests.tools import make_df, post


def tokenize_texts(spark, column, texts) -> list:
    rows = (
        make_df(spark, (post(*id_and_text) for id_and_text in enumerate(texts)))
        .select("id", column)
        .collect()
    )
    return [tokens for _, tokens in sorted(rows)]


@pytest.mark.parametrize(
    ("written", "words", "tokens", "terms"),
    [
        ("A  b ", ["A", "", "b", ""], ["a", "", "b"], ["a", "b"]),
        ("a\nb\tc", ["a\nb\tc"], ["a", "b", "c"], ["a", "b", "c"]),
        ("", [""], [""], []),
        ("  ", ["", "", ""], [], []),
        (None, None, [""], None),
    ],
)
def test_words_tokens_and_terms_split_text_differently(
    spark, written, words, tokens, terms
):
    assert [
        tokenize_texts(spark, tokenizer(), [written])[0]
        for tokenizer in (text.words, text.tokens, text.terms)
    ] == [words, tokens, terms]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ \t\n\v\f\r\x1c\x85\xa0\u3000İẞЯ#😀", max_size=8),
        min_size=30,
        max_size=60,
    )
)
def test_tokens_match_reference_implementation(spark, texts):
    assert tokenize_texts(spark, text.tokens(), texts) == [
        plain.tokens(raw_text) for raw_text in texts
    ]


def test_tokens_match_spark_ml_tokenizer(spark):
    posts = make_df(
        spark, (post(0, raw_text) for raw_text in awkward.TEXTS if raw_text is not None)
    )
    tokenized = Tokenizer(inputCol="text", outputCol="stock").transform(
        with_tokens(posts)
    )
    assert all(row.tokens == row.stock for row in tokenized.collect())


def test_lowercasing_ignores_default_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert tokenize_texts(spark, text.terms(), ["ÉIRE"]) == [["éire"]]
    finally:
        locale_class.setDefault(original_locale)


def test_hashtags_match_from_term_start_to_first_non_word_character(spark):
    (hashtags,) = tokenize_texts(
        spark,
        text.hashtags(),
        ["#Tag #tag, #tag_2!x ##double x#inner # no\xa0#break\n#ホー#two"],
    )
    assert hashtags == ["#tag", "#tag_2", "#ホー"]


def test_hashed_counts_depend_only_on_tokens(spark):
    texts = [*awkward.TEXTS, "sun", "rain", "Sun rain SUN"]
    posts = make_df(spark, (post(*id_and_text) for id_and_text in enumerate(texts)))
    rows = {row.text: row for row in with_hashed_counts(with_tokens(posts)).collect()}
    for raw_text, row in rows.items():
        assert sum(row.counts) == len(plain.tokens(raw_text))
        assert row.indices == sorted(set(row.indices))
        assert all(0 <= index < N_HASHED_FEATURES for index in row.indices)
    counts_by_index = dict(
        zip(rows["Sun rain SUN"].indices, rows["Sun rain SUN"].counts, strict=True)
    )
    assert counts_by_index == {rows["sun"].indices[0]: 2, rows["rain"].indices[0]: 1}
