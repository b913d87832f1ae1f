"""Distributed ranks, running totals and consecutive row pairs that avoid single-partition sorts.

An unpartitioned window, or one partitioned by a skewed key, sends most rows to a single task. These operators
range-partition the data into similarly sized *slices*, process the slices in parallel, and then
correct for slice boundaries using a summary of one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import freeze, get_shuffle_partitions

SortOrder = Sequence[str | Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A running total's input column, aggregate function and function for merging two partial results."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    add: Callable[[Column, Column], Column] = lambda left, right: left + right


def with_range_slice(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_slice``."""
    return df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Give each slice its own partition, as a window over ``_slice`` would otherwise hash several into one task."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")


def with_running_totals(
    df: DataFrame, order: SortOrder, **totals: RunningAggregate
) -> DataFrame:
    """Add a cumulative column for each of ``totals``, including the current row. ``order`` must have no ties."""
    # Range bounds come from a random sample, so materialise the slices before two branches depend on them.
    sliced = freeze(with_range_slice(df, order))
    slice_totals = sliced.groupBy("_slice").agg(
        *(t.aggregate(t.value).alias(name) for name, t in totals.items())
    )

    # One row per shuffle partition: small enough for one task and for a broadcast at any table size.
    global_window = Window.orderBy("_slice")
    cumulative = F.struct(
        *(
            t.aggregate(F.col(name)).over(global_window).alias(name)
            for name, t in totals.items()
        )
    )
    offsets = slice_totals.withColumn("_reached", cumulative).select(
        "_slice", F.lag("_reached").over(global_window).alias("_carried")
    )

    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = repartition_by_slice(sliced).withColumns(
        {name: t.aggregate(t.value).over(slice_window) for name, t in totals.items()}
    )
    adjusted = {
        name: F.coalesce(t.add(F.col(f"_carried.{name}"), F.col(name)), name)
        for name, t in totals.items()
    }
    return (
        local_totals.join(F.broadcast(offsets), "_slice")
        .withColumns(adjusted)
        .drop("_slice", "_carried")
    )


def with_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``rank``, a global row number starting at 1. Numbering needs no per-slice window, which saves a shuffle."""
    sorted_df = with_range_slice(df, order).sortWithinPartitions(*order)
    # The generated ids are consecutive within a slice, so each slice only needs a constant offset.
    numbered = freeze(sorted_df.withColumn("rank", F.monotonically_increasing_id()))
    slice_stats = numbered.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("rank").alias("last")
    )
    # One row per shuffle partition: small enough for one task and for a broadcast at any table size.
    offsets = slice_stats.select(
        "_slice",
        (F.sum("size").over(Window.orderBy("_slice")) - F.col("last")).alias("_shift"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_slice").withColumn(
        "rank", F.col("rank") + F.col("_shift")
    )
    return ranked.drop("_slice", "_shift")


def consecutive_pairs(df: DataFrame, condition: Column) -> DataFrame:
    """Return consecutive row pairs that satisfy ``condition``, as ``previous`` and ``current`` structs.

    Rows are ordered by all columns from left to right. Range partitioning cannot split identical rows, so
    deduplicate the input first.
    """
    slice_window = Window.partitionBy("_slice").orderBy(*df.columns)
    pairs = repartition_by_slice(with_range_slice(df, df.columns)).select(
        F.lag(F.struct(*df.columns)).over(slice_window).alias("previous"),
        F.struct(*df.columns).alias("current"),
        F.lead("_slice").over(slice_window).isNull().alias("_closes"),
    )
    is_slice_start = F.col("previous").isNull()
    is_boundary = is_slice_start | F.col("_closes")
    candidates = freeze(pairs.filter(is_boundary | condition))

    # The first and the last row of each slice: at most two rows per shuffle partition.
    boundaries = candidates.filter(is_boundary).withColumn(
        "_across", F.lag("current").over(Window.orderBy("current"))
    )
    cross_slice_pairs = boundaries.filter(is_slice_start).select(
        F.col("_across").alias("previous"), "current"
    )
    return (
        candidates.drop("_closes")
        .unionByName(cross_slice_pairs)
        .filter(~is_slice_start & condition)
    )


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` as the first column. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group sends only ``k`` rows per task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k)
