"""Attach global and per-group aggregates to rows without cross joins or partition skew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import get_shuffle_partitions

AggregateSpec = tuple[Callable[[str | Column], Column], str | Column]


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery. Spark merges subqueries over the same table into one scan."""
    return df.agg(agg_expr).scalar()


def with_group_totals(
    df: DataFrame, group_col: str, key_col: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add a column for each of ``aggregates``, such as ``(F.sum, "c")`` or ``(F.max, "c")``, per ``group_col``.

    Groups are salted with a hash of ``key_col``, which must be unique within a group. Only the per-salt
    subtotals are shuffled to one task, and the totals are joined back on the salted key, so large
    groups are distributed across the cluster without replicating small ones.
    """
    salted = df.withColumn(
        "_piece",
        F.pmod(F.xxhash64(key_col), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    subtotals = salted.groupBy(group_col, "_piece").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(group_col)
    group_totals = subtotals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(group_totals, [group_col, "_piece"]).drop("_piece")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate selecting the ``value_col`` with the highest ``count_col``. Ties go to the smallest value."""
    return F.min(F.struct(-F.col(count_col), F.col(value_col).alias("member")))[
        "member"
    ]
