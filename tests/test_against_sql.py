"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from postlens.plans import catalog
from tests.tools import assert_rows_equal, run_sql, settings, get_fixture_dir

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in catalog.get_queries().items()
    if catalog.get_reference_sql(query)
]


def assert_matches_sql(spark, query, data_dir: str) -> None:
    assert_rows_equal(
        query(spark, data_dir), run_sql(catalog.get_reference_sql(query), data_dir)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_fixture_tables(spark, query):
    assert_matches_sql(spark, query, get_fixture_dir("sf0.001"))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, query, awkward_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_matches_sql(spark, query, awkward_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, query, empty_dir):
    assert_matches_sql(spark, query, empty_dir)
