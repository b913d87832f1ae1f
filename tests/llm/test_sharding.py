from __future__ import annotations

import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postlens.llm import queries, sharding
from postlens.llm.sharding import RangeSamplingConfig
from tests import tools
from tests.llm import corpus


def shard_bytes(rows, n_shards: int) -> list[int]:
    """Return the size of each shard in bytes, after asserting that its slots are contiguous."""
    shards = [[row for row in rows if row.shard == shard] for shard in range(n_shards)]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return [sum(row.size for row in shard) for shard in shards]


def test_shard_layout_balances_shards_by_bytes(spark):
    rows = corpus.collect_sorted(
        queries.shard_layout(spark, tools.get_fixture_dir("sf0.01"))
    )
    texts = [row["text"].encode() for row in corpus.read_fixture_rows("documents")]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    sizes = shard_bytes(rows, 24)
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row.size for row in rows
    )


def test_oversized_ranges_are_split_again_despite_skew_from_duplicates(
    spark, like_a_cluster
):
    texts = ["the same text " * 3] * 2_000 + [
        corpus.generate_text(1 + i // 2 % 15, i // 2) for i in range(4_000)
    ]
    # With a fan-out of 16, a single pass cannot produce all 160 ranges.
    sharded_df = sharding.with_shards(
        corpus.make_documents(spark, texts),
        10,
        sampling=RangeSamplingConfig(16, fan_out=16),
    )
    rows = corpus.collect_sorted(sharded_df)
    sizes = shard_bytes(rows, 10)
    assert max(sizes) / min(sizes) < 1.25
    assert len({row.shard for row in rows[:2_000]}) >= 3
    assert all(
        first.shard == second.shard
        for first, second in zip(rows[2_000::2], rows[2_001::2], strict=True)
    )


def test_written_shards_are_sorted_by_key(spark, tmp_path):
    sources = [None if i % 50 == 0 else f"site{i * 7 % 300:03}" for i in range(300)]
    documents_df = corpus.make_documents(
        spark, [corpus.generate_text(5, i) for i in range(300)], sources
    )
    sharding.write_shards(
        sharding.with_shards(documents_df, 3, key=F.col("source")),
        str(tmp_path / "shards"),
    )
    written_rows = [
        row
        for file in sorted(tmp_path.glob("shards/*/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["source"] for row in written_rows] == sorted(
        sources, key=lambda source: source or ""
    )
    assert sum(row["slot"] == 0 for row in written_rows) == 3
