"""Regional variation in language use. Only posts with valid coordinates are included.

Terms are aggregated per cell first. Even the most frequent term then has only one row per cell, and the number of
cells is bounded, so partitioning by term is safe at any table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.functions.geohash import Grid
from postlens.operators.density import cell_counts, assign_cells
from postlens.operators.ordering import top_k_per_group
from postlens.operators.totals import most_frequent

# There are about a million cells at this length, the practical limit for a single task or broadcast.
MAX_CELL_LENGTH = 4
# Regions are compared pairwise, so their number must stay small: 1,024 at this length.
MAX_REGION_LENGTH = 2

_TERMS_PER_PRODUCT = 512


def _explode_items_by_cell(
    posts: DataFrame, length: int, items: Column, item_col: str
) -> DataFrame:
    """Explode each post's ``items`` array into ``(geohash, <item_col>)`` rows."""
    if length > MAX_CELL_LENGTH:
        raise ValueError(
            f"terms are mapped by geohashes of at most {MAX_CELL_LENGTH} characters, not {length}"
        )
    return assign_cells(posts.select("location", "text"), length).select(
        "geohash", F.explode(items).alias(item_col)
    )


def _count_per_cell(
    posts: DataFrame, length: int, items: Column, item_col: str
) -> DataFrame:
    return (
        _explode_items_by_cell(posts, length, items, item_col)
        .groupBy("geohash", item_col)
        .agg(F.count("*").alias("c"))
    )


def distinctive_terms(
    posts: DataFrame, length: int, k: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return the top ``k`` terms per cell, ranked by the fraction of the term's posts that fall in that cell."""
    counts = _count_per_cell(posts, length, text.distinct_terms(), "term")
    term_total = F.sum("c").over(Window.partitionBy("term"))
    scored = counts.withColumn("concentration", F.col("c") / term_total).filter(
        F.col("c") >= min_posts
    )
    ranked = top_k_per_group(
        scored, "geohash", [F.desc("concentration"), F.desc("c"), "term"], k
    )
    return ranked.select("geohash", "rank", "term", "c", "concentration")


def geographic_spread(posts: DataFrame, length: int, min_posts: int = 10) -> DataFrame:
    """Return each frequent term's cell count, top cell and effective number of cells (inverse Simpson index)."""
    return (
        _count_per_cell(posts, length, text.distinct_terms(), "term")
        .groupBy("term")
        .agg(
            F.sum("c").alias("n_posts"),
            F.count("*").alias("n_cells"),
            most_frequent("geohash", "c").alias("top_cell"),
            (F.max("c") / F.sum("c")).alias("top_share"),
            (F.pow(F.sum("c"), 2) / F.sum(F.pow("c", 2))).alias("effective_cells"),
        )
        .filter(F.col("n_posts") >= min_posts)
    )


def hashtag_density(posts: DataFrame, length: int) -> DataFrame:
    """Count posts per hashtag and cell, with ratios to the cell's total and to the hashtag's maximum cell count."""
    counts = _count_per_cell(posts, length, text.hashtags(), "hashtag")
    cell_totals = cell_counts(posts, length).withColumnRenamed("c", "cell_posts")
    return (
        counts.withColumn("largest", F.max("c").over(Window.partitionBy("hashtag")))
        .join(F.broadcast(cell_totals), "geohash")
        .select(
            "hashtag",
            "geohash",
            "c",
            (F.col("c") / F.col("cell_posts")).alias("cell_share"),
            (F.col("c") / F.col("largest")).alias("p_scaled"),
        )
    )


def script_use(posts: DataFrame, length: int) -> DataFrame:
    """Count letters per cell and writing system, with each script's ``share`` of the cell's letters.

    Hashtags, mentions and links say little about an author's language, so they are excluded, as are numbers and emoji.
    """
    letters = _count_per_cell(posts, length, text.letters(), "letter").withColumn(
        "script", text.script_of("letter")
    )
    scripts = letters.groupBy("geohash", "script").agg(F.sum("c").alias("c"))
    return scripts.withColumn(
        "share", F.col("c") / F.sum("c").over(Window.partitionBy("geohash"))
    )


def _gram_matrix(term_vectors: DataFrame, n_cells: int) -> DataFrame:
    """Compute ``(a, b, n_shared, dot)`` for cell indices ``a < b`` from one ``(cells, counts)`` row per term.

    A frequent term occurs in nearly every cell, so emitting cell pairs per term would cause a row explosion.
    Instead, each task accumulates its terms into a fixed-size matrix and emits it once.
    """
    block_size = _TERMS_PER_PRODUCT

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dot, n_shared = np.zeros((2, n_cells, n_cells))
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                cells, counts = batch.slice(start, block_size).columns
                unique_cells, col_indices = np.unique(
                    cells.flatten().to_numpy(), return_inverse=True
                )
                row_indices = np.repeat(
                    np.arange(len(cells)), cells.value_lengths().to_numpy()
                )
                block = np.zeros((len(cells), len(unique_cells)))
                block[row_indices, col_indices] = counts.flatten().to_numpy()
                indicator = (block > 0).astype(np.float32)
                dot[np.ix_(unique_cells, unique_cells)] += block.T @ block
                n_shared[np.ix_(unique_cells, unique_cells)] += indicator.T @ indicator
        a, b = np.nonzero(np.triu(n_shared, 1))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n_shared": n_shared[a, b].astype(np.int64),
                "dot": dot[a, b],
            }
        )

    partial_sums = term_vectors.mapInArrow(
        compute_partial_gram, "a bigint, b bigint, n_shared bigint, dot double"
    )
    return partial_sums.groupBy("a", "b").agg(
        F.sum("n_shared").alias("n_shared"), F.sum("dot").alias("dot")
    )


def language_similarity(posts: DataFrame, length: int = MAX_REGION_LENGTH) -> DataFrame:
    """Compute the cosine similarity of the full term-frequency vectors for each pair of regions sharing a term."""
    if length > MAX_REGION_LENGTH:
        raise ValueError(
            f"regions are geohashes of at most {MAX_REGION_LENGTH} characters, not {length}"
        )
    cell_index = F.col("x") * 2 ** Grid(length).y_bits + F.col("y")
    counts = (
        assign_cells(posts.select("location", "text"), length)
        .withColumn("cell", cell_index)
        .select("cell", "geohash", F.explode(text.terms()).alias("term"))
        .groupBy("cell", "geohash", "term")
        .agg(F.count("*").alias("c"))
    )
    # Each list has at most one entry per region. Terms unique to one region contribute only to its norm.
    term_vectors = (
        counts.groupBy("term")
        .agg(F.collect_list(F.struct("cell", "c")).alias("entries"))
        .filter(F.size("entries") > 1)
        .select("entries.cell", "entries.c")
    )
    region_norms = counts.groupBy("cell", "geohash").agg(F.sqrt(F.sum(F.pow("c", 2))))
    return (
        _gram_matrix(term_vectors, 32**length)
        .join(F.broadcast(region_norms.toDF("a", "name_a", "norm_a")), "a")
        .join(F.broadcast(region_norms.toDF("b", "name_b", "norm_b")), "b")
        .select(
            F.least("name_a", "name_b").alias("cell_a"),
            F.greatest("name_a", "name_b").alias("cell_b"),
            "n_shared",
            F.least(
                F.col("dot") / (F.col("norm_a") * F.col("norm_b")), F.lit(1.0)
            ).alias("cosine"),
        )
    )
