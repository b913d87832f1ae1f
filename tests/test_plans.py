"""Tests for query plans: scans, shuffles, and the absence of expensive operators."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.models import selection, word_vectors
from postlens.models.classifiers import fit_tree
from postlens.models.features import with_tokens
from postlens.models.word_vectors import learn_from_text
from postlens.operators import dialects, records
from postlens.operators.lookups import prefilter_by_id_range
from postlens.plans import corpus, features, maps, words
from postlens.session import freeze, checkpoint_by_key
from postlens.sources import tables
from tests.tools import make_df, post, get_fixture_dir

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_plan_nodes(node_name: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (corpus.project_statuses, 0),
        (corpus.sample_posts_by_id, 0),
        (corpus.split_labelled_examples, 0),
        (maps.assign_geohash, 0),
        (features.hashed_term_counts, 0),
        (maps.cell_bounds_and_area, 1),
        (words.word_counts, 1),
        (words.explore_words, 1),
        (features.fit_word_vectors, 2),
        (words.term_geographic_spread, 2),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(spark, query, n_shuffles):
    plan = get_query_plan(query(spark, get_fixture_dir("sf0.001")))
    assert (
        count_plan_nodes("Scan parquet", plan),
        count_plan_nodes("Exchange", plan),
    ) == (1, n_shuffles)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (words.word_counts, "text:string"),
        (maps.density_pyramid, "location:struct<latitude:double,longitude:double>"),
    ],
)
def test_scan_prunes_unused_columns(spark, query, columns):
    assert set(
        re.findall(
            "ReadSchema: struct<(.*)>",
            get_query_plan(query(spark, get_fixture_dir("sf0.001"))),
        )
    ) == {columns}


@pytest.mark.parametrize(
    "query",
    [
        maps.cell_density,
        maps.smoothed_cell_density,
        words.region_language_similarity,
        features.nearest_tokens,
    ],
)
def test_plan_avoids_cross_joins_and_row_at_a_time_udfs(spark, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_query_plan(query(spark, get_fixture_dir("sf0.001"))),
    )


def test_id_range_filter_is_pushed_down_to_scan(spark):
    plan = get_query_plan(
        prefilter_by_id_range(
            tables.posts(spark, get_fixture_dir("sf0.001")), spark.range(5, 10)
        )
    )
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,9)" in plan


def test_in_memory_vocabulary_lookup_avoids_shuffle(spark):
    posts = tables.posts(spark, get_fixture_dir("sf0.001"))
    plan = get_query_plan(learn_from_text(posts).embed(with_tokens(posts)))
    assert (
        count_plan_nodes("ArrowEvalPython", plan),
        count_plan_nodes("Exchange", plan),
    ) == (1, 0)


def test_rows_without_rare_tokens_skip_checkpoint_and_shuffle(spark, monkeypatch):
    posts = make_df(spark, [post(1, "common words")] * 50 + [post(2, "common rarity")])
    vectors = learn_from_text(posts, max_core=2)
    checkpointed_dfs = []

    def freeze_spy(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(freeze(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(word_vectors, "freeze", freeze_spy)
    embedded = vectors.embed(with_tokens(posts))
    assert [df.count() for df in checkpointed_dfs] == [1]
    fast_path_plan = (
        embedded._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .children()
        .head()
        .toString()
    )
    assert "LocalTableScan" in fast_path_plan and not re.search(
        "Exchange|ExistingRDD", fast_path_plan
    )
    assert [row.n_known for row in embedded.collect()] == [2] * 51


def test_table_checkpointed_by_key_is_not_shuffled_or_sorted_again(spark):
    plan = get_query_plan(
        spark.range(5).join(checkpoint_by_key(spark.range(100), "id"), "id", "left")
    )
    assert (count_plan_nodes("Exchange", plan), count_plan_nodes("Sort", plan)) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    ("operator", "length"),
    [(dialects.hashtag_density, 5), (dialects.language_similarity, 3)],
)
def test_rejects_geohash_length_with_too_many_cells_per_task(spark, operator, length):
    with pytest.raises(ValueError, match="at most"):
        operator(tables.posts(spark, get_fixture_dir("sf0.001")), length)


def test_fit_tree_sizes_shards_from_label_counts_without_rescanning(spark, monkeypatch):
    examples = records.with_label(tables.posts(spark, get_fixture_dir("sf0.001")))
    expected_vectors = sorted(learn_from_text(examples).table().collect())
    monkeypatch.setattr(
        type(examples), "count", lambda df: pytest.fail("the rows were counted again")
    )
    assert (
        sorted(fit_tree(examples).pipeline.stages[1].vectors.table().collect())
        == expected_vectors
    )


def test_learning_curve_computes_each_sample_once(spark):
    n_rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_reads(post_id):
        n_rows_read.add(1)
        return True

    examples = spark.range(200).selectExpr(
        "id", "IF(id % 2 = 1, 'photo', 'words') AS text", "double(id % 2) AS label"
    )
    instrumented_df = examples.filter(count_reads.asNondeterministic()("id"))
    (row,) = selection.learning_curve(
        instrumented_df, examples, percents=[50]
    ).collect()
    assert (n_rows_read.value, row.n_scored, row.n_correct) == (200, 200, 200)
