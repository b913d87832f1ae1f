from __future__ import annotations

import math
from collections import Counter

import pytest

from postlens.llm import mixing, queries
from postlens.session import create_small_dataframe
from tests import tools
from tests.llm import corpus

WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["b", None, "\U0001f600", "B", "\uffee", "a", "a"]
    weights_df = mixing.assign_cyclic_weights(
        corpus.make_documents(spark, ["x"] * 7, sources)
    )
    assert dict(weights_df.collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "\uffee": 1,
        "\U0001f600": 2,
        None: 3,
    }


def test_redistributes_budget_from_capped_sources(spark):
    # An equal split would be 400 each. The null source is capped at 30, which pushes 'mid' past its cap of 450 too.
    sizes = {"big": 1_000, "mid": 150, None: 10, "unweighted": 40, "silent": 0}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)] + [
        "silent",
        "mid",
    ]
    docs_df = corpus.make_documents(
        spark, ["w\tw\nw " * 3 + "a\u00a0b"] * 120 + [" \r", None], sources
    )
    weights_df = create_small_dataframe(
        spark,
        [("big", 1.0), ("mid", 1.0), ("mid", 0.5), (None, 1.0), ("silent", 0.0)],
        WEIGHT_SCHEMA,
    )
    rows = corpus.collect_sorted(mixing.with_copy_counts(docs_df, weights_df))

    assert {row.source: row.source_size for row in rows} == sizes
    targets = {"big": 720, "mid": 450, None: 30, "unweighted": 0, "silent": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {
        source: sum(row.copies * row.size for row in rows if row.source == source)
        for source in sizes
    } == targets
    assert [row.copies for row in rows[-2:]] == [0, 0]


def test_mix_is_independent_of_partitioning(spark):
    sources = ["hot"] * 200 + ["warm"] * 70 + ["cold"] * 30
    docs_df = corpus.make_documents(
        spark, [corpus.generate_text(1 + i % 40, i) for i in range(300)], sources
    )
    weights_df = create_small_dataframe(
        spark, [("hot", 1.0), ("warm", 2.0), ("cold", 1.0)], WEIGHT_SCHEMA
    )
    copy_counts = Counter(
        {
            row.doc_id: row.copies
            for row in mixing.with_copy_counts(docs_df, weights_df).collect()
        }
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with tools.settings(spark, shuffle_conf):
        mixed_rows = mixing.mix(docs_df.repartition(5), weights_df).collect()
    assert Counter(row.doc_id for row in mixed_rows) == copy_counts
    assert set(copy_counts.values()) == {0, 1, 2, 3}
    assert set(mixed_rows) <= set(docs_df.collect())


def test_source_mix_query_is_within_one_document_of_each_target(spark):
    rows = corpus.collect_sorted(
        queries.source_mix(spark, tools.get_fixture_dir("sf0.01"))
    )
    texts = [row["text"].encode() for row in corpus.read_fixture_rows("documents")]
    assert [row.size for row in rows] == [len(text.split()) for text in texts]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = target / source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            <= {0, 1, 2, 3}
        )
