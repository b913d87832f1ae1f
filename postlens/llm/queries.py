"""Predefined reports over a corpus directory. Each applies one operator to a full table and flattens the result."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    decontamination,
    jaccard_join,
    mixing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    tables,
    token_counts,
    toxicity,
    vector_search,
)
from postlens.llm.documents import text
from postlens.llm.spans import span

N_SHARDS = 24
QUERY_EVERY = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def _filter_by_kind(spans_col: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans_col, lambda s: s["kind"].isin(*kinds))


def _count_by_kind(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    return [
        F.size(_filter_by_kind(spans_col, [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    ]


def _format_spans(
    spans: Column,
    kinds: Sequence[str],
    sort_key: Callable[[Column, Column], tuple[Column, Column]],
) -> Column:
    """Format distinct spans as comma-separated 'kind:start:end' entries, ordered by ``sort_key(kind_rank, start)``."""

    def build_entry(s: Column) -> Column:
        first, second = sort_key(
            F.array_position(F.lit(list(kinds)), s["kind"]), s["start"]
        )
        formatted = F.concat_ws(":", s["kind"], s["start"], s["end"])
        return F.struct(
            first.alias("first"),
            second.alias("second"),
            s["end"],
            formatted.alias("written"),
        )

    return F.array_join(
        F.array_distinct(F.sort_array(F.transform(spans, build_entry))["written"]), ","
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    report = decontamination.with_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("bigint")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 13)) AS sizes FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS stretch
    FROM (SELECT *, unnest((FROM sizes)) AS size FROM split)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM stretches d JOIN stretches i USING (stretch) WHERE i.is_item AND NOT d.is_item
), counted AS (
    SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM split LEFT JOIN hit_words USING (id) WHERE NOT is_item GROUP BY ALL
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with cyclic source weights (1, 2, 3, 1, ...)."""
    documents = tables.documents(spark, data_dir)
    sampled = mixing.with_copy_counts(
        documents, mixing.assign_cyclic_weights(documents)
    )
    n_words = F.col("copies") * F.col("size")
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_words.alias("taken"),
        "source",
        "copies",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text checksum, shard and slot across 24 shards of roughly equal byte size."""
    documents = tables.documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text().cast("binary"))
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharding.with_shards(documents, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential pattern matches per document. Values that are likely real get a span of kind 'live'."""
    kinds = [detector.kind for detector in secret_scan.HIGH_CONFIDENCE_DETECTORS]

    def get_value_spans(verdict: str) -> Column:
        return F.array_distinct(secret_scan.value_spans(F.col("secrets"), [verdict]))

    def format_findings(spans: Column) -> Column:
        return _format_spans(
            spans, [*kinds, "live"], lambda kind_rank, start: (start, kind_rank)
        )

    base_spans = F.transform(
        _filter_by_kind("secrets", kinds),
        lambda s: span(s["start"], s["end"], s["kind"]),
    )
    return secret_scan.with_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *_count_by_kind("secrets", kinds),
        F.sha2(format_findings(base_spans), 256).alias("base_sha256"),
        format_findings(F.concat(base_spans, get_value_spans("live"))).alias("spans"),
        *(
            F.size(get_value_spans(verdict)).cast("bigint").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's similarity class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    clustered = jaccard_join.with_similarity_classes(tables.documents(spark, data_dir))
    return clustered.select("doc_id", "class_id", "n_links", "class_size")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = tables.embeddings(spark, data_dir)
    return vector_search.nearest(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document. Words that reveal an identifier get a span of kind 'term'."""
    kinds = [detector.kind for detector in personal_data.PII_DETECTORS]

    def format_findings(spans: Column) -> Column:
        return _format_spans(
            spans,
            [*kinds, personal_data.TERM_KIND],
            lambda kind_rank, start: (kind_rank, start),
        )

    return personal_data.with_personal_data(tables.documents(spark, data_dir)).select(
        "doc_id",
        *_count_by_kind("personal_data", kinds),
        F.sha2(format_findings(_filter_by_kind("personal_data", kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("personal_data")).alias("spans"),
        *_count_by_kind("personal_data", [personal_data.TERM_KIND]),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging over 512 tokens. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = token_counts.with_token_counts(
        tables.documents(spark, data_dir), tokenizer_file
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and report each document's expected severity, from 0 (harmless) to 3."""
    documents = tables.documents(spark, data_dir)
    model = toxicity.fit_from_binary_labels(documents, tables.labels(spark, data_dir))
    return toxicity.with_toxicity(documents, model).select(
        "doc_id", "severity", "grade", "p_toxic", "toxic"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weakly supervised model and report each document's quality score and ``keep`` flag."""
    documents = tables.documents(spark, data_dir)
    return quality.with_quality(documents, quality.fit_quality_model(documents)).select(
        "doc_id", "quality_score", "keep"
    )


REPORTS = (
    benchmark_overlap,
    source_mix,
    shard_layout,
    secret_findings,
    similarity_classes,
    nearest_vectors,
    personal_data_findings,
    document_token_counts,
    toxicity_grades,
    quality_scores,
)
