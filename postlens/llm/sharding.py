"""Range-partition a corpus into shards of roughly equal byte size, using only native Spark expressions.

Documents are ordered by a sort key. A size-weighted sample of the keys gives quantile boundaries (*splitters*) that
divide the key space into many small ranges. Exact range sizes are then computed, and oversized ranges are resampled
and split. A shard consists of contiguous ranges. Tasks process ranges, so a shard can be much larger than any task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.documents import unique_column_name, text
from postlens.operators.sampling import SEED
from postlens.session import freeze, get_shuffle_partitions

# Per-record overhead for the id, in addition to the text.
RECORD_BYTES = 8
# Approximate cap on the number of ranges at any corpus size, since splitters and range totals are broadcast.
MAX_RANGES = 2**18

_MIN_TIEBREAKER = -(2**63)


@dataclass(frozen=True)
class RangeSamplingConfig:
    """Range granularity and sample size settings for range partitioning."""

    ranges_per_shard: int = 64
    range_bytes: int = 2**27
    samples_per_range: int = 16
    # Maximum number of subranges per range in one pass. This bounds the sample that a single task sorts.
    fan_out: int = 4_096
    seed: int = SEED

    def bytes_per_range(self, total_bytes: int, n_shards: int) -> float:
        return max(
            min(total_bytes / (n_shards * self.ranges_per_shard), self.range_bytes),
            total_bytes / MAX_RANGES,
            1,
        )


def _sort_key(key: Column, tiebreaker: Column) -> Column:
    return F.struct(key.alias("key"), tiebreaker.alias("tie"))


def _with_range_id(
    df: DataFrame, position_col: str, splitters: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's range id: the number of splitters at or before its position, found by binary search."""
    steps = [2**power for power in reversed(range(splitters.count().bit_length() + 1))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(F.col(output_col), index + step - 1) <= F.col(position_col),
            index + step,
        ).otherwise(index)

    with_splitters = df.withColumn(
        output_col, splitters.agg(F.sort_array(F.collect_list("position"))).scalar()
    )
    return with_splitters.withColumn(
        output_col, F.aggregate(F.lit(steps), F.lit(0), advance)
    )


def _sample_splitters(
    records: DataFrame,
    oversized: DataFrame,
    target_bytes: float,
    sampling: RangeSamplingConfig,
    attempt: int,
) -> DataFrame:
    """Return new splitters for the oversized ranges, using the quantiles of a size-weighted sample."""
    subrange_bytes = F.greatest(F.col("bytes") / sampling.fan_out, F.lit(target_bytes))
    candidates = records.join(
        F.broadcast(oversized.select("range", subrange_bytes.alias("part"))), "range"
    )
    stride = F.col("part") / sampling.samples_per_range
    uniform = (
        F.xxhash64(F.lit(f"splitter:{sampling.seed}:{attempt}"), "position") / 2.0**64
        + 0.5
    )
    weight = F.greatest(F.col("bytes"), stride)
    window = Window.partitionBy("range").orderBy("position")
    sample = candidates.filter(uniform * stride < F.col("bytes")).withColumn(
        "quantile", F.floor((F.sum(weight).over(window) - weight) / F.col("part"))
    )
    boundaries = sample.groupBy("range", "quantile").agg(
        F.min("position").alias("position")
    )
    # Records with the same key stay in one range unless they fill an entire quantile.
    key = F.col("position.key")
    tiebreaker = F.when(
        F.lag(key).over(window).eqNullSafe(key), F.col("position.tie")
    ).otherwise(_MIN_TIEBREAKER)
    return (
        boundaries.withColumn("position", _sort_key(key, tiebreaker))
        .filter(F.col("quantile") > 0)
        .select("position")
    )


def _compute_ranges(
    records: DataFrame, target_bytes: float, sampling: RangeSamplingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the splitters and the range statistics ``(range, bytes, n_rows, largest)``.

    Excluding its largest record, no range exceeds ``2 * target_bytes``.
    """
    splitters = records.select("position").limit(0)
    for attempt in count():
        bucketed = _with_range_id(records, "position", splitters, "range")
        aggs = (
            F.sum("bytes").alias("bytes"),
            F.sum("n_rows").alias("n_rows"),
            F.max("bytes").alias("largest"),
        )
        range_stats = freeze(bucketed.groupBy("range").agg(*aggs))
        oversized = range_stats.filter(
            F.col("bytes") - F.col("largest") > 2 * target_bytes
        )
        if oversized.isEmpty():
            return splitters, range_stats
        splitters = freeze(
            splitters.union(
                _sample_splitters(bucketed, oversized, target_bytes, sampling, attempt)
            ).distinct()
        )


def _places(
    range_stats: DataFrame, total_bytes: int, n_shards: int, n_tasks: int
) -> DataFrame:
    """Return ``(range, place)`` with each range's shard and task, assigned by its byte midpoint, and its first slot."""
    midpoint = (
        F.sum("bytes").over(Window.orderBy("range")) - F.col("bytes") / 2
    ) / total_bytes
    assigned = range_stats.withColumns(
        {
            "shard": (midpoint * n_shards).cast("int"),
            "task": (midpoint * n_tasks).cast("int"),
        }
    )
    first_slot = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("n_rows")
    return assigned.select(
        "range",
        F.struct("shard", "task", first_slot.alias("first_slot")).alias("place"),
    )


def with_shards(
    documents: DataFrame,
    n_shards: int,
    key: Column | None = None,
    sampling: RangeSamplingConfig = RangeSamplingConfig(),
) -> DataFrame:
    """Add ``size`` in bytes, ``shard`` and ``slot`` (the zero-based row index within the shard, ordered by ``key``).

    The default key is a seeded hash of the text, which randomises the order and keeps identical texts in one shard
    unless their combined size exceeds a range. Ties are broken by a hash of the id and text, and null keys sort first.
    A shard's size deviates from the mean by at most the size of the largest range. Texts are never split, so a very
    long one may leave a shard empty. A null text counts as zero bytes. Rows with the same key, id and text get
    consecutive slots. Existing columns with the same names are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"there is at least one shard, not {n_shards}")
    position_col, range_col, assignment_col, task_col = (
        unique_column_name(documents, name)
        for name in ("position", "range", "place", "task")
    )
    order_key = F.xxhash64(F.lit(sampling.seed), text()) if key is None else key
    sized = documents.withColumns(
        {
            position_col: _sort_key(order_key, F.xxhash64("doc_id", text())),
            "size": F.octet_length(text()).cast("bigint") + RECORD_BYTES,
        }
    )
    projected = sized.select(F.col(position_col).alias("position"), "size")
    records = freeze(
        projected.groupBy("position").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n_rows")
        )
    )
    total_bytes = records.agg(F.sum("bytes")).first()[0] or 1
    splitters, range_stats = _compute_ranges(
        records, sampling.bytes_per_range(total_bytes, n_shards), sampling
    )

    n_tasks = get_shuffle_partitions(documents.sparkSession)
    assignments = _places(range_stats, total_bytes, n_shards, n_tasks).toDF(
        range_col, assignment_col
    )
    assigned = _with_range_id(sized, position_col, splitters, range_col).join(
        F.broadcast(assignments), range_col, "left"
    )
    partitioned = assigned.withColumn(
        task_col, F.col(assignment_col)["task"]
    ).repartitionById(n_tasks, task_col)
    slot = (
        F.col(assignment_col)["first_slot"]
        + F.row_number().over(
            Window.partitionBy(task_col, range_col).orderBy(position_col)
        )
        - 1
    )
    return partitioned.withColumns(
        {"shard": F.col(assignment_col)["shard"], "slot": slot}
    ).drop(position_col, range_col, assignment_col, task_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``with_shards`` output to a new directory, partitioned by ``shard``. Each file holds consecutive slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
