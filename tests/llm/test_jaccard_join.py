from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import jaccard_join, queries
from postlens.llm.minhash_forest import MinHashForest, Tries, find_similar_pairs
from postlens.operators.components import find_connected_components
from postlens.session import create_small_dataframe
from tests import tools
from tests.llm import corpus


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def expected_edges(texts: list[str | None]) -> set[tuple[int, int]]:
    shingle_sets = list(map(shingles, texts))
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    }


def component_min_ids(n: int, edges: set[tuple[int, int]]) -> list[int]:
    min_ids = list(range(n))
    while any(min_ids[i] != min_ids[j] for i, j in edges):
        for i, j in edges:
            min_ids[i] = min_ids[j] = min(min_ids[i], min_ids[j])
    return min_ids


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int, int]]:
    edges = expected_edges(texts)
    class_ids = component_min_ids(len(texts), edges)
    return [
        (class_id, class_ids.count(class_id), sum(i in edge for edge in edges))
        for i, class_id in enumerate(class_ids)
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_clusters_and_edges_match_brute_force_across_many_tiles(spark, like_a_cluster):
    base_words = corpus.words(150, "base")
    chain_words = corpus.words(400, "story")
    texts = [replace_random_words(base_words, 1 + i % 3, i) for i in range(120)] + [
        " ".join(base_words)
    ] * 40
    # Sliding windows form a chain in which each text is similar only to its neighbours.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        "Three short words",
        "three, SHORT words!",
        "three short",
        None,
        "",
        "?!",
        "?",
    ]
    # Sharing 8 of 10 shingles is exactly at the 0.8 threshold; 8 of 11 is below it.
    texts += [
        " ".join(corpus.words(15, seed)[:n])
        for seed, n in [(1, 12), (1, 14), (2, 12), (2, 15)]
    ]
    rows = corpus.collect_sorted(
        jaccard_join.with_similarity_classes(
            corpus.make_documents(spark, texts), block_nodes=25
        )
    )
    assert [
        (row.class_id, row.class_size, row.n_links) for row in rows
    ] == brute_force_clusters(texts)
    assert [row.n_links for row in rows[-11:]] == [1, 1, 0, 1, 1, 0, 0, 1, 1, 0, 0]
    assert rows[189].class_size == 30


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    base_words = corpus.words(100, "form")
    row_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(tiles_df, forest):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, forest)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    texts = [" ".join([*base_words, f"customer{i}"]) for i in range(2_000)] + [
        " ".join(base_words[:85])
    ]
    rows = jaccard_join.with_similarity_classes(
        corpus.make_documents(spark, texts), block_nodes=50
    ).collect()
    assert {(row.class_id, row.class_size, row.n_links) for row in rows} == {
        (0, 2_001, 2_000)
    }
    assert row_counts[0] < 1.1 * len(texts)


def test_similarity_classes_query_matches_brute_force(spark):
    rows = corpus.collect_sorted(
        queries.similarity_classes(spark, tools.get_fixture_dir("sf0.01"))
    )
    expected = brute_force_clusters(
        [row["text"] for row in corpus.read_fixture_rows("documents")]
    )
    assert [(row.class_id, row.class_size, row.n_links) for row in rows] == expected


def test_higher_target_recall_shortens_prefixes_and_finds_more_pairs():
    texts = [
        replace_random_words(corpus.words(100, i // 2), 2 * (i % 2), i)
        for i in range(400)
    ]
    expected_pairs = expected_edges(texts)
    node_ids = np.arange(400)

    def measure_recall(forest: MinHashForest) -> float:
        endpoints = find_similar_pairs(
            forest,
            forest.shingle_sets(pa.array(texts)),
            node_ids,
            node_ids,
            np.full(400, -1),
            node_ids,
        )
        actual_pairs = set(zip(*(ids.tolist() for ids in endpoints), strict=True))
        assert actual_pairs <= expected_pairs
        return len(actual_pairs) / len(expected_pairs)

    low_recall_forest, high_recall_forest = (
        MinHashForest(n_trees=8, target_recall=target) for target in (0.6, 0.99)
    )
    assert (low_recall_forest.shortest_prefix, high_recall_forest.shortest_prefix) == (
        9,
        3,
    )
    assert (
        0.55
        <= measure_recall(low_recall_forest)
        < 0.9
        < 0.97
        <= measure_recall(high_recall_forest)
    )


def test_finds_borderline_match_among_many_near_duplicates():
    base_words = corpus.words(100, 121)
    forest = MinHashForest()
    node_ids = np.arange(121)
    texts = [" ".join([*base_words, f"customer{i}"]) for i in range(120)] + [
        " ".join(base_words[:82])
    ]
    shingle_sets = forest.shingle_sets(pa.array(texts))
    # The last text has a Jaccard similarity of 0.804 with all others, but shares no full-length label with any of them.
    assert (
        not Tries(forest.labels(shingle_sets, forest.depth))
        .meet(node_ids[:-1], node_ids[-1:], forest.depth)
        .any()
    )
    left_ids, right_ids = find_similar_pairs(
        forest, shingle_sets, node_ids, node_ids, np.full(121, -1), node_ids
    )
    assert set(
        zip(left_ids.tolist(), right_ids.tolist(), strict=True)
    ) == expected_edges(texts)
    assert (right_ids == 120).sum() == 120


def test_trie_nodes_represent_common_prefixes():
    labels = np.random.default_rng(1).integers(2, size=(30, 4, 3), dtype=np.uint32)
    indices = np.arange(30)
    for length in range(5):
        expected = (
            (labels[:, None, :length] == labels[None, :, :length])
            .all(axis=2)
            .transpose(2, 0, 1)
        )
        assert (Tries(labels).meet(indices, indices, length) == expected).all()


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashForest(threshold=0.1, n_trees=4)


def test_finds_connected_components_of_random_graph(spark):
    rng = random.Random(3)
    edges = {tuple(sorted(rng.sample(range(80), 2), reverse=True)) for _ in range(55)}
    actual = dict(
        find_connected_components(
            create_small_dataframe(
                spark, [*edges, (5, 5)], "node bigint, parent bigint"
            )
        ).collect()
    )
    assert actual == {
        node: min_id
        for node, min_id in enumerate(component_min_ids(80, edges))
        if min_id != node
    }
