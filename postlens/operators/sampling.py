"""Sampling, train/test splits and cross-validation folds.

Sampling *by id* hashes the id, so it is deterministic on any cluster, in batch or streaming, and
duplicate posts never leak across a split. Sampling *by row* treats duplicates independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 1


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not at {fraction}")
    return fraction


def draw(salt: str, seed: int = SEED, key_col: str = "id") -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 digest of '<salt>:<seed>:<key>'.

    Different salts give independent values. Without a salt, a 30% sample would be a subset of a 70% split.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), F.col(key_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def sample_by_id(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Return all rows for a fraction of the ids. For a given seed, smaller samples are subsets of larger ones."""
    return (
        df
        if _validate_fraction(fraction) == 1
        else df.filter(draw("sample", seed) < fraction)
    )


def sample_rows(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Sample each row with probability ``fraction``.

    With a seed, rows are selected by hash and duplicates are sampled proportionally. Seeded samples are reproducible
    and nested regardless of partitioning, at the cost of a shuffle.
    """
    if _validate_fraction(fraction) == 1:
        return df
    if seed is None:
        return df.filter(F.rand() < fraction)
    row_counts = df.groupBy(*df.columns).agg(
        F.count("*").alias("_copies"), F.xxhash64(*df.columns).alias("_hash")
    )
    n_sampled = sampled_copy_count("_copies", fraction, "_hash", seed)
    return (
        row_counts.filter(n_sampled > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), n_sampled)))
        .select(*df.columns)
    )


def sampled_copy_count(
    count_col: str, fraction: float, key_col: str, seed: int = SEED
) -> Column:
    """Return how many duplicates of a row to sample: ``count_col * fraction``, with hash-based stochastic rounding.

    A unique row is selected with probability ``fraction``, and a heavily duplicated row cannot skew the sample size.
    """
    return F.ceil(
        F.col(count_col) * _validate_fraction(fraction) - draw("sample", seed, key_col)
    )


def is_held_out(train_fraction: float, seed: int = SEED) -> Column:
    """Return a predicate that is true for rows whose id is in the holdout set."""
    return draw("split", seed) >= _validate_fraction(train_fraction)


def with_split(
    df: DataFrame, train_fraction: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'test'. Existing assignments are stable when rows are added."""
    return df.withColumn(
        "split", F.when(is_held_out(train_fraction, seed), "test").otherwise("train")
    )


def assign_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign each id to a cross-validation fold, from 0 to ``n_folds - 1``."""
    return F.floor(draw("fold", seed) * n_folds).cast("int")
