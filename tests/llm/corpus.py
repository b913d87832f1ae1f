"""Small corpora for the tests. All text is generated from random syllables."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from postlens.session import create_small_dataframe
from tests import tools

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
ITEM_SCHEMA = "item_id bigint, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprstv" for vowel in "aeiou"]


def words(n: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n)
    ]


def generate_text(n: int, seed: object) -> str:
    """Generate ``n`` random words, grouped into ten-word sentences."""
    tokens = words(n, seed)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n, 10)
    )


def make_documents(
    spark, texts: Sequence[str | None], sources: Sequence[str | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = zip(range(len(texts)), texts, sources or ["web"] * len(texts), strict=True)
    return create_small_dataframe(spark, list(rows), DOCUMENT_SCHEMA)


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_fixture_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{tools.get_fixture_dir(scale)}/{table}.parquet").to_pylist()


def format_spans(spans: Iterable[tuple[str, int, int]]) -> list[str]:
    return [f"{kind}:{start}:{end}" for kind, start, end in spans]


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
