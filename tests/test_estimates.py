"""Check that approximate aggregations are within their error bounds of exact results computed in pure Python."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from postlens.plans import estimates
from tests import plain
from tests.tools import to_sorted_tuples, get_fixture_dir

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir) -> str:
    return {
        "supplied": get_fixture_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantiles(
    actual: list[int], quantiles: list[float], values: list[int], error: float
) -> None:
    sorted_values = sorted(values)
    rank_tolerance = error * len(values) + 1
    for value, quantile in zip(actual, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def read_geohashed_posts(data_dir: str, length: int) -> list[tuple[str, dict]]:
    return [
        (cell, row)
        for row in plain.read(data_dir, "posts")
        if (cell := plain.geohash(row["location"], length))
    ]


def test_approx_users_per_cell(spark, data_dir):
    user_ids_by_cell = defaultdict(list)
    for cell, row in read_geohashed_posts(data_dir, 6):
        for length in range(1, 7):
            user_ids_by_cell[cell[:length]].append(row["user_id"])
    result = estimates.approx_users_per_cell(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (cell, len(cell), len(ids)) for cell, ids in user_ids_by_cell.items()
    )
    assert all(
        1 <= row.approx_users == approx_count(len(set(user_ids_by_cell[row.geohash])))
        for row in result
    )


def test_approx_vocabulary_size(spark, data_dir):
    terms_by_hour = defaultdict(list)
    for row in plain.read(data_dir, "posts"):
        if row["ts"] and plain.terms(row["text"]):
            terms_by_hour[truncate_to_hour(row["ts"])] += plain.terms(row["text"])
    expected, cumulative_terms = [], set()
    for hour, terms in sorted(terms_by_hour.items()):
        cumulative_terms.update(terms)
        expected.append(
            (
                hour,
                len(terms),
                approx_count(len(set(terms))),
                approx_count(len(cumulative_terms)),
            )
        )
    assert (
        sorted(to_sorted_tuples(estimates.approx_vocabulary_size(spark, data_dir)))
        == expected
    )


def test_approx_arrival_delay_quantiles(spark, data_dir):
    delays_by_hour = defaultdict(list)
    for row in plain.read(data_dir, "statuses"):
        if row["ts"]:
            delays_by_hour[truncate_to_hour(row["received_at"])].append(
                (row["received_at"] - row["ts"]) // timedelta(microseconds=1)
            )
    result = to_sorted_tuples(estimates.approx_arrival_delay_quantiles(spark, data_dir))
    assert len(result) == len(delays_by_hour)
    for hour, n_statuses, *percentiles, max_delay in result:
        assert (n_statuses, max_delay) == (
            len(delays_by_hour[hour]),
            max(delays_by_hour[hour]),
        )
        assert_quantiles(
            percentiles, [0.5, 0.9, 0.99], delays_by_hour[hour], error=0.005
        )


def test_approx_density_breaks(spark, data_dir):
    cells = [cell for cell, _ in read_geohashed_posts(data_dir, 7)]
    result = sorted(estimates.approx_density_breaks(spark, data_dir).collect())
    assert [row.hash_length for row in result] == (list(range(3, 8)) if cells else [])
    for length, n_cells, *percentiles, max_count in result:
        counts = list(Counter(cell[:length] for cell in cells).values())
        assert (n_cells, max_count) == (len(counts), max(counts))
        assert_quantiles(percentiles, [0.5, 0.75, 0.9, 0.99], counts, error=0.002)
