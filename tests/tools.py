"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens import schemas
from postlens.session import setting

TABLE_SCHEMAS = {
    "posts": schemas.POST,
    "archived_posts": schemas.ARCHIVED_POST,
    "statuses": schemas.STATUS,
    "feed_lines": schemas.FEED_LINE,
}

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
NEW_YEAR_MS = 1_704_067_200_000


def get_fixture_dir(scale_factor: str) -> str:
    """Return the directory of fixture tables for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def settings(spark, values: dict[str, str]) -> Iterator[None]:
    """Override Spark SQL settings for the duration of the block."""
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(setting(spark, key, value))
        yield


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2024-01-01 00:00 UTC."""
    return NEW_YEAR + timedelta(seconds=seconds)


def nth_window_end(n: int) -> int:
    """Return the end of the n-th five-minute window of 2024, in epoch milliseconds."""
    return NEW_YEAR_MS + n * 300_000


def point(latitude: float | None, longitude: float | None) -> dict:
    return {"latitude": latitude, "longitude": longitude}


def post(id: int, text: str | None = "", **fields) -> dict:
    return {
        "id": id,
        "user_id": 1,
        "text": text,
        "location": None,
        "has_media": False,
        "ts": None,
    } | fields


def status(id: int, arrival: float, text: str | None = "", **fields) -> dict:
    defaults = {"geo_location": None, "media_entities": None, "ts": None}
    return (
        {"id": id, "user_id": 1, "text": text, "received_at": timestamp_at(arrival)}
        | defaults
        | fields
    )


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows: Iterable[dict], schema: str = schemas.POST) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, rows: Iterable[dict], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to plain tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return sorted(
        map(
            _normalise_value,
            result.to_pylist() if isinstance(result, pa.Table) else result,
        ),
        key=_sort_key,
    )


def _values_match(first, second) -> bool:
    if isinstance(first, tuple) and isinstance(second, tuple):
        return len(first) == len(second) and all(map(_values_match, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return type(first) is type(second) and first == second


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.column_names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)
