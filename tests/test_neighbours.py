"""Tests that nearest-neighbour search matches a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from postlens.models.neighbours import with_nearest
from postlens.plans.features import nearest_tokens
from tests import plain
from tests.tools import make_df, get_fixture_dir


def assert_matches_brute_force(rows: list, k: int = 5) -> None:
    token_index = {row.token: index for index, row in enumerate(rows)}
    unit_vectors = np.array([row.vector / np.linalg.norm(row.vector) for row in rows])
    for index, row in enumerate(rows):
        cosines = unit_vectors @ unit_vectors[index]
        top_cosines = np.sort(np.delete(cosines, index))[::-1][:k]
        assert len(set(row.nearest) - {row.token}) == len(row.nearest)
        assert row.cosines == pytest.approx(top_cosines, abs=1e-12)
        assert row.cosines == pytest.approx(
            [cosines[token_index[token]] for token in row.nearest], abs=1e-12
        )


def make_point_clouds() -> dict[str, np.ndarray]:
    noise = np.random.default_rng(1).normal
    return {
        "none": np.empty((0, 3)),
        "alone": np.ones((1, 3)),
        "fewer_than_wanted": noise(size=(4, 3)),
        "on_the_axes": np.vstack([np.eye(3), -np.eye(3), 2 * np.eye(3)]),
        "even": noise(size=(1_500, 3)),
        "a_speck_and_outliers": np.vstack(
            [[1, 0, 0] + noise(0, 1e-8, (1_000, 3)), noise(size=(12, 3))]
        ),
        "a_third_are_equal": np.vstack(
            [np.tile([0.3, -0.2, 0.9], (400, 1)), noise(size=(800, 3))]
        ),
        "two_components": noise(size=(300, 2)),
    }


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", make_point_clouds())
def test_point_cloud_neighbours_match_brute_force(spark, name):
    cloud = make_point_clouds()[name]
    records = (
        {"token": f"t{index}", "vector": vector}
        for index, vector in enumerate(cloud.tolist())
    )
    rows = with_nearest(
        make_df(spark, records, "token string, vector array<double>"),
        "token",
        cloud.shape[1],
    ).collect()
    assert len(rows) == len(cloud)
    assert_matches_brute_force(rows)


def test_frequent_token_neighbours_match_brute_force(spark):
    counts = Counter(
        token
        for row in plain.read(get_fixture_dir("sf0.01"), "posts")
        for token in plain.tokens(row["text"])
    )
    rows = nearest_tokens(spark, get_fixture_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        entry for entry in counts.items() if entry[1] >= 10
    )
    assert_matches_brute_force(rows)
