"""Exactly-once writes of micro-batches to plain Parquet tables.

Spark's file sink cannot update rows, and its commit log hides from readers whatever a batch job, such as a
backfill, writes to the same table. These sinks need no commit log. A batch's output is first staged next to
the checkpoint and marked as complete, and only then published. A batch that is replayed after a failure finds
its completed staging output and only finishes publishing it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions import clock
from postlens.operators.lookups import prefilter_by_id_range
from postlens.operators.totals import global_aggregate
from postlens.session import cached, setting, create_small_dataframe
from postlens.sources.files import FileSystemClient, ScratchDir
from postlens.sources.folders import (
    get_partition_values,
    read_folders,
    overwrite_partitions,
)
from postlens.streaming.runner import BatchAction, get_checkpoint_path

# Takes the existing rows and a batch's rows, in that order, and returns the merged rows to store.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Compact a table after this many batches or small files: about once an hour, at one batch a minute.
COMPACT_EVERY = 60

# Status ids hold a millisecond timestamp from bit 22 up, so a 44-bit range spans 70 minutes. Ranges map to a fixed
# number of partitions by modulo, which also bounds the partition count for any other kind of id.
ID_RANGE = "id_range"
ID_RANGE_BITS = 44
ID_FOLDERS = 4_096

_COMPLETE = "_COMPLETE"
_DATA = "[!_.]*"
_SMALL_FILE_BYTES = 2**23
_PARALLEL_MOVES = 16


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a stream's table, or return an empty DataFrame if it does not exist yet."""
    if not FileSystemClient(spark).exists(table):
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(table)
        .select(*StructType.fromDDL(schema).names)
    )


class _BatchCommitter:
    """Commits each micro-batch of a stream to one table exactly once."""

    def __init__(self, output: str, table: str) -> None:
        self._folder = (
            f"{get_checkpoint_path(output)}/staged{table.removeprefix(output)}"
        )

    def run(
        self,
        fs: FileSystemClient,
        batch_id: int,
        write: Callable[[str], None],
        publish: Callable[[str], None],
    ) -> None:
        """Stage a batch with ``write``, then ``publish`` it, skipping steps that an earlier attempt completed."""
        published_marker = f"{self._folder}/published-{batch_id}"
        if fs.exists(published_marker):
            return
        staging_dir = ScratchDir(fs, self._folder, str(batch_id))
        if complete_markers := fs.glob(f"{self._folder}/{batch_id}-*/{_COMPLETE}"):
            publish(complete_markers[0].removesuffix(f"/{_COMPLETE}"))
        else:
            staging_dir.fill(write)
            fs.touch(f"{staging_dir.path}/{_COMPLETE}")
            publish(staging_dir.path)
        # Only the last batch is ever replayed, so a single marker is kept and renamed for each batch.
        if previous_markers := fs.glob(f"{self._folder}/published-*"):
            fs.move(previous_markers[0], published_marker)
        else:
            fs.make_folder(published_marker)
        staging_dir.discard()


def _write_partitions(df: DataFrame, path: str, folder_column: str | None) -> None:
    """Write the rows in one pass. A small partition becomes one file, and a skewed one is split across tasks."""
    if folder_column is None:
        df.write.parquet(path)
        return
    # File creation dominates the cost of writing a small partition, so avoid coalescing them into a few tasks.
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        df.hint("rebalance", folder_column).write.parquet(
            path, partitionBy=folder_column
        )


def _move_contents(fs: FileSystemClient, source: str, target: str) -> None:
    """Move data files and directories in parallel. File names are unique, so only directory names can collide."""

    def move(path: str) -> None:
        destination = f"{target}/{path.rsplit('/', 1)[1]}"
        if not fs.exists(destination):
            fs.move(path, destination)
        elif not fs.is_file(destination):
            _move_contents(fs, path, destination)

    fs.make_folder(target)
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(move, fs.glob(f"{source}/{_DATA}")))


class AppendSink:
    """Appends each batch's rows to a table, partitioned by ``folder_column`` if given.

    The table is the stream's ``output`` directory itself, or its subdirectory ``name``.
    """

    def __init__(
        self, output: str, name: str | None = None, folder_column: str | None = None
    ) -> None:
        self.table = f"{output}/{name}" if name else output
        self._folder_column = folder_column
        self._staging = _BatchCommitter(output, self.table)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        fs = FileSystemClient(batch_df.sparkSession)
        self._staging.run(
            fs,
            batch_id,
            write=lambda path: _write_partitions(batch_df, path, self._folder_column),
            publish=lambda path: _move_contents(fs, path, self.table),
        )


class MergeSink:
    """Merges each batch into a table with a numeric partition column, reading and rewriting only affected partitions.

    The table is the stream's ``output`` directory itself, or its subdirectory ``name``.
    ``merge`` need not be idempotent: a replayed batch is never merged twice.
    """

    def __init__(
        self,
        output: str,
        folder_column: str,
        merge: MergeFunction,
        name: str | None = None,
    ) -> None:
        self.table = f"{output}/{name}" if name else output
        self._folder_column = folder_column
        self._merge = merge
        self._staging = _BatchCommitter(output, self.table)

    def _publish(self, df: DataFrame) -> None:
        overwrite_partitions(
            df.hint("rebalance", self._folder_column), self.table, self._folder_column
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        merged_batch_df = self._merge(batch_df.limit(0), batch_df)
        if batch_id == 0:
            # The first batch does not depend on existing rows, so writing it is idempotent.
            self._publish(merged_batch_df)
            return

        def write(path: str) -> None:
            with cached(batch_df):
                affected_partitions = get_partition_values(
                    batch_df, self._folder_column
                )
                existing_df = read_folders(
                    spark,
                    self.table,
                    self._folder_column,
                    affected_partitions,
                    batch_df.schema,
                )
                self._merge(existing_df, batch_df).write.parquet(path)

        def publish(path: str) -> None:
            self._publish(spark.read.schema(merged_batch_df.schema).parquet(path))

        self._staging.run(FileSystemClient(spark), batch_id, write, publish)


class FirstPerIdSink:
    """Deduplicates by ``id``, keeping the row with the lowest ``rank``, or all rows of an id while none has a rank.

    The table, partitioned by id range, is the only state. A batch reads only the affected partitions and appends files
    to them. It rewrites a partition only to remove rows from it, or to compact it once it has many small files.
    """

    def __init__(
        self, output: str, rank: Column, compact_every: int = COMPACT_EVERY
    ) -> None:
        self.table = output
        self._rank = rank
        self._compact_every = compact_every
        self._staging = _BatchCommitter(output, self.table)

    def _firsts(self, df: DataFrame) -> DataFrame:
        first = F.min_by(F.struct("*"), self._rank).alias("first")
        ranked_df = (
            df.filter(self._rank.isNotNull()).groupBy("id").agg(first).select("first.*")
        )
        return (
            df.filter(self._rank.isNull())
            .join(ranked_df, "id", "left_anti")
            .unionByName(ranked_df)
        )

    def _is_crowded(self, fs: FileSystemClient, partition: int) -> bool:
        sizes = fs.sizes(f"{self.table}/{ID_RANGE}={partition}/{_DATA}")
        return sum(size < _SMALL_FILE_BYTES for size in sizes) >= self._compact_every

    def _write(self, fs: FileSystemClient, batch_df: DataFrame, path: str) -> None:
        affected_partitions = get_partition_values(batch_df, ID_RANGE)
        existing_df = read_folders(
            batch_df.sparkSession,
            self.table,
            ID_RANGE,
            affected_partitions,
            batch_df.schema,
        )
        min_ranks_df = (
            prefilter_by_id_range(existing_df, batch_df)
            .groupBy("id")
            .agg(F.min(self._rank).alias("_best"), F.lit(True).alias("_known"))
        )
        candidates_df = self._firsts(batch_df).join(min_ranks_df, "id", "left")
        with cached(
            candidates_df.filter(
                F.col("_best").isNull() | (self._rank < F.col("_best"))
            )
        ) as upserts_df:
            added_df = upserts_df.select(*batch_df.columns)
            updates_df = upserts_df.filter(F.col("_known") & self._rank.isNotNull())
            partitions_to_rewrite = {
                *get_partition_values(updates_df, ID_RANGE),
                *(p for p in affected_partitions if self._is_crowded(fs, p)),
            }
            needs_rewrite = F.col(ID_RANGE).isin(partitions_to_rewrite)
            _write_partitions(
                added_df.filter(~needs_rewrite), f"{path}/added", ID_RANGE
            )
            if partitions_to_rewrite:
                unchanged_df = existing_df.filter(needs_rewrite).join(
                    updates_df, "id", "left_anti"
                )
                added_df.filter(needs_rewrite).unionByName(unchanged_df).write.parquet(
                    f"{path}/rewritten"
                )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        fs = FileSystemClient(batch_df.sparkSession)
        with_range_df = batch_df.withColumn(
            ID_RANGE, F.pmod(F.shiftright("id", ID_RANGE_BITS), F.lit(ID_FOLDERS))
        )

        def write(path: str) -> None:
            with cached(with_range_df):
                self._write(fs, with_range_df, path)

        def publish(path: str) -> None:
            if fs.exists(f"{path}/rewritten"):
                rewritten_df = spark.read.schema(with_range_df.schema).parquet(
                    f"{path}/rewritten"
                )
                overwrite_partitions(
                    rewritten_df.hint("rebalance", ID_RANGE), self.table, ID_RANGE
                )
            _move_contents(fs, f"{path}/added", self.table)

        self._staging.run(fs, batch_id, write, publish)


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that upserts a batch's rows, replacing existing rows with the same keys."""
    return lambda existing_df, batch_df: existing_df.join(
        batch_df, list(keys), "left_anti"
    ).unionByName(batch_df)


def aggregate_by_key(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that aggregates existing and new rows by key, per column, e.g. ``c=F.sum``."""

    def merge(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        agg_exprs = (
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        )
        return existing_df.unionByName(batch_df).groupBy(*keys).agg(*agg_exprs)

    return merge


def with_period(windows_df: DataFrame, size_ms: int = clock.DAY_MS) -> DataFrame:
    """Add the partition column ``period_ms``, so that a batch rewrites only the periods it affects."""
    return windows_df.withColumn(
        "period_ms", clock.floor_ms(F.col("window_end_ms"), size_ms)
    )


def window_sink(
    output: str, name: str | None = None, **aggregates: Callable[[str], Column]
) -> BatchAction:
    """Return a sink that aggregates each batch's row for a window with the existing one, e.g. ``n=F.sum``."""
    sink = MergeSink(
        output,
        "period_ms",
        aggregate_by_key(["period_ms", "window_end_ms"], **aggregates),
        name,
    )
    return lambda windows_df, batch_id: sink(with_period(windows_df), batch_id)


def merge_on_read_sink(
    output: str, merge: MergeFunction, compact_every: int = COMPACT_EVERY
) -> BatchAction:
    """Return a merge-on-read sink for aggregates with scattered updates: each batch writes only its own rows.

    The table is a ring buffer of ``compact_every`` partitions. At the start of each cycle (``lap``), all rows are
    compacted into the first partition. The others are then stale, and are overwritten in turn. ``compact_every`` must
    not change across restarts of a stream.
    """
    sink = MergeSink(output, "slot", lambda existing_df, batch_df: batch_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % compact_every
        if slot == 0 and batch_id > 0:
            batch_df = merge(
                read_unmerged_rows(
                    batch_df.sparkSession, output, batch_df.schema.toNullable().toDDL()
                ),
                batch_df,
            )
        sink(
            batch_df.withColumns(
                {"lap": F.lit(batch_id - slot).cast("bigint"), "slot": F.lit(slot)}
            ),
            batch_id,
        )

    return write_batch


def read_unmerged_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the unmerged rows of a merge-on-read table's current compaction cycle."""
    df = read_table(spark, output, f"{schema}, lap bigint")
    return df.filter(F.col("lap") == global_aggregate(df, F.max("lap"))).drop("lap")
