from __future__ import annotations

import numpy as np
import pytest

from postlens.llm import queries, vector_search
from postlens.llm.vector_search import LSHForest
from postlens.session import create_small_dataframe
from tests import tools
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(rows, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k against exact search, after validating the scores, ranks and order of the results."""
    n_hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]], rel=1e-12
        )
        true_neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        n_hits += len({row.vec_id for row in neighbours} & set(true_neighbour_ids))
    return n_hits / (k * len(query_ids))


def test_nearest_vectors_meets_target_recall(spark):
    vectors = np.array(
        [row["embedding"] for row in corpus.read_fixture_rows("embeddings", "sf0.1")]
    )
    neighbours_df = queries.nearest_vectors(spark, tools.get_fixture_dir("sf0.1"))
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        recall(neighbours_df.collect(), vectors, range(0, len(vectors), 20), 20) >= 0.95
    )


def test_recall_holds_across_segments_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1_500, 24)) * rng.lognormal(
        sigma=0.5, size=(1_500, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    neighbours_df = vector_search.nearest(vectors_df, queries_df, 10, segment_rows=200)
    actual_recall = recall(neighbours_df.collect(), vectors, range(0, 1_500, 5), 10)
    assert actual_recall >= 0.95
    assert vector_search.measure_recall(
        neighbours_df, vectors_df, queries_df, 10
    ) == pytest.approx(actual_recall)


def test_lsh_scan_stops_early_when_neighbours_are_close():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((100, 32)).repeat(
        40, axis=0
    ) + 0.2 * rng.standard_normal((4_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = np.arange(0, 4_000, 80)
    assert all(
        20 <= len(candidates) < 100
        for candidates, _ in LSHForest().scan(
            vectors, vectors[query_ids], query_ids, 20
        )
    )


def test_few_candidates_require_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(7).standard_normal((4_000, 32))
    query_ids = np.arange(0, 4_000, 200)
    original_score_fn = vector_search._scores
    exact_score_counts = []

    def count_and_score(
        vectors: np.ndarray, rows: np.ndarray, query: np.ndarray
    ) -> np.ndarray:
        exact_score_counts.append(len(rows))
        return original_score_fn(vectors, rows, query)

    monkeypatch.setattr(vector_search, "_scores", count_and_score)
    n_candidates = sum(
        len(candidates)
        for candidates, _ in LSHForest().scan(
            vectors, vectors[query_ids], query_ids, 20
        )
    )
    assert 20 * len(query_ids) <= sum(exact_score_counts) < n_candidates / 10


@pytest.mark.parametrize("size", [1e-160, 1.0, 1e100])
def test_ranking_is_exact_for_differences_below_float32_precision(size):
    rng = np.random.default_rng(11)
    vectors = (rng.standard_normal(16) + 1e-7 * rng.standard_normal((600, 16))) * size
    # The queries are zero in these dimensions, which spread the vectors across the LSH trees without affecting scores.
    vectors = np.hstack([vectors, rng.standard_normal((600, 8)) * size])
    query_vectors = np.hstack([vectors[:70, :16], np.zeros((70, 8))])
    scan_results = LSHForest(target_recall=1).scan(
        vectors, query_vectors, np.full(70, -1), 5
    )
    for query, (candidates, scores) in zip(query_vectors, scan_results, strict=True):
        exact_scores = np.einsum("ij,j->i", vectors, query)
        assert sorted(candidates) == list(range(600))
        assert (
            sorted(zip(-scores, candidates, strict=True))[:5]
            == sorted(zip(-exact_scores, range(600), strict=True))[:5]
        )


def test_nearest_drops_duplicate_and_null_ids_in_separate_query_table(spark):
    vectors_df = create_small_dataframe(
        spark,
        [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (2, [0.0, 2.0]), (3, None)],
        VECTOR_SCHEMA,
    )
    queries_df = create_small_dataframe(
        spark,
        [
            (9, [1.0, 1.0]),
            (9, [1.0, 1.0]),
            (2, [3.0, 0.0]),
            (None, [1.0, 1.0]),
            (8, []),
        ],
        VECTOR_SCHEMA,
    )
    tools.assert_rows_equal(
        vector_search.nearest(vectors_df, queries_df),
        [(9, 1, 2, 2.0), (9, 2, 1, 1.0), (2, 1, 1, 3.0)],
    )


def test_nearest_handles_invalid_rows_duplicates_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (2, [9.0, 9.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [5.0, 5.0]), (5, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS segment", "'x' AS rank", "'x' AS dimension"
    )
    neighbours_df = vector_search.nearest(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    )
    tools.assert_rows_equal(
        neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )
    assert vector_search.nearest(vectors_df.limit(0), vectors_df).count() == 0
    assert vector_search.nearest(vectors_df, vectors_df.limit(0)).count() == 0
