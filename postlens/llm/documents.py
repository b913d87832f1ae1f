"""Helpers for building document keys and joining results computed on narrow tables back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import freeze

# Maximum number of 16-byte keys to broadcast. Broadcasting avoids shuffling the document text.
MAX_BROADCAST_KEYS = 2**21


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def key(*extra_cols: str) -> Column:
    """Build the join ``key`` from ``doc_id`` and a hash of the text and ``extra_cols``. Never null; sorts by id."""
    content_hash = F.xxhash64(text(), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(
    documents: DataFrame, results: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``. Unmatched documents get nulls."""
    key_col = unique_column_name(documents, "key")
    keyed = documents.withColumn(key_col, key(*extra_cols)).drop(
        *results.drop("key").columns
    )
    return keyed.join(results.withColumnRenamed("key", key_col), key_col, "left").drop(
        key_col
    )


def exclude_by_key(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded_keys``, leaving the columns unchanged."""
    key_col = unique_column_name(documents, "key")
    keys = freeze(excluded_keys.select(F.col("key").alias(key_col)))
    right_side = F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    return (
        documents.withColumn(key_col, key())
        .join(right_side, key_col, "anti")
        .drop(key_col)
    )


def select_one_per_key(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row per ``key`` in ``selected_keys``, columns unchanged. Ties go to the row whose JSON sorts first."""
    packed = documents.select(key(), F.struct("*").alias("row")).join(
        selected_keys.select("key"), "key", "semi"
    )
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
    return packed.groupBy("key").agg(first_row.alias("row")).select("row.*")
