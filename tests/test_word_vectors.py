"""Tests for word vectors, with the vocabulary either fully in memory or mostly in a lookup table."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from postlens.models.features import with_tokens
from postlens.models.skipgram import train_token_vectors
from postlens.models.word_vectors import MAX_CORE, WordVectors, learn_from_text
from postlens.plans import features
from postlens.sources import tables
from tests import awkward, plain
from tests.tools import assert_rows_equal, make_df, post, settings, get_fixture_dir

SMALL_CORE = 1_000


@pytest.fixture(
    scope="module", params=[MAX_CORE, SMALL_CORE], ids=["all_core", "mostly_tail"]
)
def vectors(request, spark) -> WordVectors:
    model = learn_from_text(
        tables.posts(spark, get_fixture_dir("sf0.01")), max_core=request.param
    )
    assert model.core.count() <= request.param
    assert (model.tail is None) == (request.param == MAX_CORE)
    return model


@pytest.fixture(scope="module")
def token_lists() -> list[list[str]]:
    return [
        plain.tokens(row["text"])
        for row in plain.read(get_fixture_dir("sf0.01"), "posts")
    ]


def assert_one_usable_vector_per_token(
    rows: list, token_lists: list[list[str]]
) -> None:
    counts = Counter(token for tokens in token_lists for token in tokens)
    assert sorted(row[:2] for row in rows) == sorted(counts.items())
    assert all(
        len(row.vector) == 3 and np.isfinite(row.vector).all() and any(row.vector)
        for row in rows
    )


def assert_neighbours_lie_together(rows: list, token_lists: list[list[str]]) -> None:
    unit_vectors = {
        row.token: np.array(row.vector) / np.linalg.norm(row.vector) for row in rows
    }
    mean_adjacent_cosine = np.mean(
        [
            unit_vectors[a] @ unit_vectors[b]
            for tokens in token_lists
            for a, b in pairwise(tokens)
        ]
    )
    centroid = np.mean(
        [unit_vectors[token] for tokens in token_lists for token in tokens], axis=0
    )
    assert mean_adjacent_cosine > centroid @ centroid + 0.2


def test_every_token_has_a_vector(vectors, token_lists):
    assert_one_usable_vector_per_token(vectors.table().collect(), token_lists)


def test_adjacent_tokens_have_similar_vectors(vectors, token_lists):
    assert_neighbours_lie_together(vectors.table().collect(), token_lists)


def test_sharded_training_is_deterministic_and_preserves_similarity(spark, token_lists):
    tokenized = with_tokens(tables.posts(spark, get_fixture_dir("sf0.01")))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        first, second = (
            sorted(train_token_vectors(tokenized, shard_tokens=3_000).collect())
            for _ in range(2)
        )
    assert first == second
    assert_one_usable_vector_per_token(first, token_lists)
    assert_neighbours_lie_together(first, token_lists)


def test_training_updates_every_token_with_context(spark, token_lists):
    def train_vectors(documents: list[list[str]]) -> dict[str, list[float]]:
        vectors_df = train_token_vectors(
            make_df(
                spark,
                ({"tokens": tokens} for tokens in documents),
                "tokens array<string>",
            )
        )
        return dict(vectors_df.select("token", "vector").collect())

    trained = train_vectors(token_lists)
    untrained = train_vectors([[token] for token in trained])
    updated_tokens = {
        token for token, vector in trained.items() if vector != untrained[token]
    }
    assert updated_tokens == {
        token for tokens in token_lists if len(tokens) > 1 for token in tokens
    }


def test_tokens_are_never_paired_across_posts(spark):
    def train_isolated_token_vector(*other_texts: str) -> list[float]:
        posts = make_df(spark, (post(1, text) for text in ["loner", *other_texts] * 20))
        return (
            train_token_vectors(with_tokens(posts))
            .filter("token = 'loner'")
            .first()
            .vector
        )

    assert train_isolated_token_vector("a b", "c d e") == train_isolated_token_vector()


def test_embedding_is_mean_vector_with_zeros_for_unknown_tokens(spark, vectors):
    vocabulary = {row.token: row.vector for row in vectors.table().collect()}
    texts = awkward.TEXTS * 2 + [
        row["text"] for row in plain.read(get_fixture_dir("sf0.001"), "statuses")
    ]
    tokenized = with_tokens(make_df(spark, (post(1, text) for text in texts)))
    embedding_rows = vectors.embed(tokenized).collect()
    feature_rows = vectors.with_features(tokenized).collect()

    def get_expected_embedding(text: str | None):
        tokens = plain.tokens(text)
        total = sum(
            (np.array(vocabulary[token]) for token in tokens if token in vocabulary),
            np.zeros(3),
        )
        return pytest.approx(total / max(len(tokens), 1), abs=1e-9)

    assert len(embedding_rows) == len(feature_rows) == len(texts)
    assert all(
        row.n_known == sum(token in vocabulary for token in plain.tokens(row.text))
        for row in embedding_rows
    )
    assert all(row.vector == get_expected_embedding(row.text) for row in embedding_rows)
    assert all(
        row.features.toArray() == get_expected_embedding(row.text)
        for row in feature_rows
    )


def test_vectors_round_trip_through_save_and_load(spark, vectors, tmp_path):
    vectors.save(str(tmp_path))
    assert_rows_equal(WordVectors.load(spark, str(tmp_path)).table(), vectors.table())


def test_all_tokens_are_in_tail_when_none_is_frequent(spark):
    texts = [f"only-{i} once-{i}" for i in range(10)]
    posts = make_df(spark, (post(1, text) for text in texts))
    vectors = learn_from_text(posts, max_core=5)
    assert_one_usable_vector_per_token(
        vectors.tail.collect(), [text.split() for text in texts]
    )
    assert {row.n_known for row in vectors.embed(with_tokens(posts)).collect()} == {2}


def test_fit_word_vectors_handles_edge_case_texts(spark, awkward_dir):
    token_lists = [
        plain.tokens(row["text"]) for row in plain.read(awkward_dir, "posts")
    ]
    assert_one_usable_vector_per_token(
        features.fit_word_vectors(spark, awkward_dir).collect(), token_lists
    )


def test_embeddings_separate_statuses_with_and_without_media(spark):
    statuses = plain.read(get_fixture_dir("sf0.01"), "statuses")
    has_media = {row["id"]: bool(row["media_entities"]) for row in statuses}
    rows = features.embed_statuses(spark, get_fixture_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (row["id"], len(plain.tokens(row["text"]))) for row in statuses
    )
    media_vectors, non_media_vectors = (
        np.array([row.vector for row in rows if has_media[row.id] == flag])
        for flag in (True, False)
    )
    projection_axis = media_vectors.mean(axis=0) - non_media_vectors.mean(axis=0)
    assert (
        np.greater.outer(
            media_vectors @ projection_axis, non_media_vectors @ projection_axis
        ).mean()
        > 0.75
    )


def test_sharding_preserves_tokens(spark):
    documents = [
        [],
        [""],
        ["", "a", "", ""],
        ["new york", "a"],
        [" "],
        ["ネゅ", "a\u3000b"],
    ]
    tokenized = make_df(
        spark, ({"tokens": tokens} for tokens in documents), "tokens array<string>"
    )
    assert_one_usable_vector_per_token(
        train_token_vectors(tokenized).collect(), documents
    )
