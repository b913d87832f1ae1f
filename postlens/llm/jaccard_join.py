"""Jaccard similarity self-join of a corpus on word shingles, using a MinHash LSH forest.

1. Deduplicate documents with identical shingle sets into one *node*, so exact duplicates add no further cost.
2. Group nodes by forest *branch*. Most nodes share no branch, so their text is never shuffled.
3. Assign overlapping branches to one *bucket* (the ``home`` column). Near-duplicates share many branches, but each text
   is sent to a bucket only once.
4. In a large bucket, treat the nodes within half the maximum distance of its centre as a *clique*. Jaccard distance is
   a metric, so the triangle inequality guarantees they are all linked and no pairwise comparison is needed.
5. Split each bucket into blocks. Each block pair is one task, a *tile*, unless both blocks are in the bucket's clique.
   A tile scans the sorted tries, verifies all candidates exactly, and returns one row per linked node, not per link.
6. Merge the edges from cliques and tiles into connected components, which are the similarity classes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.arrays import index_range
from postlens.llm.batches import per_text
from postlens.llm.documents import join_results, key, select_one_per_key, text
from postlens.llm.minhash_forest import MinHashForest, find_similar_pairs
from postlens.operators.components import find_connected_components
from postlens.operators.lookups import lookup, apply_bloom_filter, bit_mask
from postlens.operators.totals import with_group_totals
from postlens.session import freeze, checkpoint_by_key

# Target number of nodes per block. Nodes with more than 1,024 shingles are weighted proportionally higher.
BLOCK_NODES = 512
_NODE_SHINGLES = 1_024
_PAIRS_PER_STEP = 64
# Maximum number of hot branches to broadcast, at two integers each.
_MAX_HOT_BRANCHES = 2**16
_SAMPLE_ONE_IN = 64


def _compute_sketches(documents: DataFrame, forest: MinHashForest) -> DataFrame:
    """Return ``(key, digest, n_shingles, branches)`` for every input row."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = forest.shingle_sets(texts)
        fields = {
            "digest": pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "branches": pa.array(
                list(forest.branches(shingle_sets)), pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    sketch_col = per_text(
        sketch_batch, "digest binary, n_shingles bigint, branches array<bigint>"
    )
    return documents.select(key(), sketch_col.alias("sketch")).select("key", "sketch.*")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``node`` id, its ``n_copies`` and its minimum ``key``."""
    deduplicated = sketches.groupBy("digest", "n_shingles").agg(
        F.count("*").alias("n_copies"),
        F.min("key").alias("key"),
        F.first("branches").alias("branches"),
    )
    # Sort before assigning ids so they stay the same if a failed task is retried.
    return deduplicated.sortWithinPartitions("digest").withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_shared_branches(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Return ``(node, tree, least)`` for each member of a shared branch, where ``least`` is the branch's representative.

    To avoid skew, the largest branches are detected by sampling and handled with a broadcast join; the rest are
    shuffled by branch. This limits each group to a few blocks or 1/65,536 of all leaves. The final result is the same
    whichever path handles a branch.
    """
    leaves = nodes.select(
        "digest", "node", F.posexplode("branches").alias("tree", "branch")
    )
    sampled = leaves.filter(F.xxhash64("digest") % _SAMPLE_ONE_IN == 0).groupBy(
        "branch"
    )
    sizes = sampled.agg(
        F.min("node").alias("least"),
        (_SAMPLE_ONE_IN * (F.count("*") - 1)).alias("size"),
    )
    largest = (
        sizes.filter(F.col("size") > block_nodes)
        .orderBy(F.desc("size"), "branch")
        .limit(_MAX_HOT_BRANCHES)
    )
    hot_branches = F.broadcast(freeze(largest.drop("size")))
    branch_window = Window.partitionBy("branch")
    cold_leaves = leaves.join(hot_branches, "branch", "anti").withColumns(
        {
            "least": F.min("node").over(branch_window),
            "size": F.count("*").over(branch_window),
        }
    )
    return (
        cold_leaves.filter("size > 1")
        .drop("size")
        .unionByName(leaves.join(hot_branches, "branch"))
        .select("node", "tree", "least")
    )


def _assign_buckets(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Return one row per bucket (``home``) and ``node``, with a ``trees`` bitmask of the node's branches in that bucket.

    Each branch is assigned to the smallest neighbour of its representative node. This co-locates near-duplicates, but
    unlike a connected component, a bucket cannot grow through chains of incidental LSH collisions.
    """
    members = _find_shared_branches(nodes, block_nodes)
    neighbours = freeze(
        members.groupBy("node", "least").agg(
            F.bit_or(bit_mask(F.col("tree"))).alias("trees")
        )
    )
    buckets = (
        neighbours.groupBy("node")
        .agg(F.min("least").alias("home"))
        .withColumnRenamed("node", "least")
    )
    bucketed = lookup(neighbours, buckets, "least", salt="node")
    load = F.greatest(F.col("n_shingles") / _NODE_SHINGLES, F.lit(1)).alias("load")
    assignments = bucketed.groupBy("home", "node").agg(F.bit_or("trees").alias("trees"))
    return assignments.join(nodes.select("node", "key", "n_copies", load), "node")


def _find_cliques(
    assignments: DataFrame, texts: DataFrame, forest: MinHashForest, block_nodes: int
) -> DataFrame:
    """Return ``(node, n_copies, clique)`` for nodes within half the maximum distance of a large bucket's centre.

    The centre is the node with the most branches in the bucket.
    """

    def compute_similarities(
        member_texts: pa.Array, centre_texts: pa.Array
    ) -> pa.Array:
        scores = []
        for offset in range(0, len(member_texts), _PAIRS_PER_STEP):
            shingle_sets = (
                forest.shingle_sets(side[offset : offset + _PAIRS_PER_STEP])
                for side in (member_texts, centre_texts)
            )
            for a, b in zip(*shingle_sets, strict=True):
                n_common = len(np.intersect1d(a, b, assume_unique=True))
                scores.append(n_common / (len(a) + len(b) - n_common))
        return pa.array(scores, pa.float64())

    centre_key = F.max(F.struct(F.bit_count("trees"), "key"))["key"].alias("key")
    large_buckets = (
        assignments.groupBy("home")
        .agg(centre_key, F.sum("load").alias("load"))
        .filter(F.col("load") > block_nodes)
    )
    centres = freeze(
        large_buckets.join(texts, "key").select("home", F.col("text").alias("centre"))
    )
    members = lookup(
        apply_bloom_filter(assignments, centres, "home").join(texts, "key"),
        centres,
        "home",
        salt="node",
    )
    similarity = F.arrow_udf(compute_similarities, "double").asNondeterministic()(
        "text", "centre"
    )
    clique_members = members.filter(similarity >= (1 + forest.threshold) / 2)
    return clique_members.groupBy("node", "n_copies").agg(F.min("home").alias("clique"))


def _build_block_pairs(
    assignments: DataFrame, cliques: DataFrame, texts: DataFrame, block_nodes: int
) -> DataFrame:
    """Replicate each assigned node and its text to every tile ``(home, low, high)`` that includes its ``block``."""
    singleton_id = -1 - F.col("node")
    with_cliques = assignments.join(
        cliques.drop("n_copies"), "node", "left"
    ).withColumn("clique", F.coalesce("clique", singleton_id))

    def when_in_clique(
        clique_value: Column | int, non_clique_value: Column | int
    ) -> Column:
        return F.when(F.col("clique") == F.col("home"), clique_value).otherwise(
            non_clique_value
        )

    load_aggs = {
        "loose_load": (F.sum, when_in_clique(0, F.col("load"))),
        "clique_load": (F.sum, when_in_clique(F.col("load"), 0)),
    }
    n_non_clique_blocks, n_clique_blocks = (
        F.ceil(F.col(name) / block_nodes) for name in load_aggs
    )
    # Clique blocks are numbered last and are paired only with non-clique blocks.
    block_id = when_in_clique(n_non_clique_blocks, 0) + F.pmod(
        F.xxhash64("key"), when_in_clique(n_clique_blocks, n_non_clique_blocks)
    )
    with_blocks = (
        with_group_totals(with_cliques, "home", "node", **load_aggs)
        .withColumn("block", block_id)
        .join(texts, "key")
    )
    paired = with_blocks.withColumn(
        "other",
        F.explode(
            index_range(n_non_clique_blocks + when_in_clique(0, n_clique_blocks))
        ),
    )
    low = F.least("block", "other").alias("low")
    high = F.greatest("block", "other").alias("high")
    return paired.select(
        "home", low, high, "block", "node", "n_copies", "trees", "clique", "text"
    )


def _label_components(
    nodes: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node id in its connected component."""
    labels = nodes.copy()
    while (labels[first] != labels[second]).any():
        np.minimum.at(labels, first, labels[second])
        np.minimum.at(labels, second, labels[first])
    return labels


def _verified(tiles: DataFrame, forest: MinHashForest) -> DataFrame:
    """Verify candidate pairs and return ``(node, parent, n_links)`` per tile and linked node.

    Within the tile, ``parent`` is the node's component label and ``n_links`` is the number of documents linked to it.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        numeric_cols = ("block", "node", "n_copies", "trees", "clique")
        blocks, nodes, n_copies, trees, cliques = (
            tile[name].to_numpy() for name in numeric_cols
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        shingle_sets = forest.shingle_sets(tile["text"].combine_chunks())
        first, second = find_similar_pairs(
            forest, shingle_sets, left, right, trees, cliques
        )
        n_links = np.bincount(first, n_copies[second], len(nodes)) + np.bincount(
            second, n_copies[first], len(nodes)
        )
        columns = {
            "node": nodes,
            "parent": _label_components(nodes, first, second),
            "n_links": n_links.astype(np.int64),
        }
        return pa.table({name: values[n_links > 0] for name, values in columns.items()})

    return tiles.groupBy("home", "low", "high").applyInArrow(
        verify_tile, "node bigint, parent bigint, n_links bigint"
    )


def _build_edges(
    documents: DataFrame, nodes: DataFrame, forest: MinHashForest, block_nodes: int
) -> DataFrame:
    """Return ``(node, parent, n_links)`` from all cliques and tiles. Each link is counted in exactly one of them."""
    assignments = freeze(_assign_buckets(nodes, block_nodes))
    candidate_texts = apply_bloom_filter(
        documents.select(key(), text().alias("text")), assignments, "key"
    ).dropDuplicates(["key"])
    texts = checkpoint_by_key(candidate_texts.join(assignments, "key", "semi"), "key")
    cliques = freeze(_find_cliques(assignments, texts, forest, block_nodes))
    totals = with_group_totals(
        cliques, "clique", "node", parent=(F.min, "node"), n_rows=(F.sum, "n_copies")
    )
    clique_edges = totals.select(
        "node", "parent", (F.col("n_rows") - F.col("n_copies")).alias("n_links")
    )
    return _verified(
        _build_block_pairs(assignments, cliques, texts, block_nodes), forest
    ).unionByName(clique_edges)


def _similarity_join(
    documents: DataFrame, forest: MinHashForest, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, digest)`` per input row and ``(digest, key, n_copies, n_links, component)`` per node."""
    sketches = freeze(_compute_sketches(documents, forest))
    nodes = freeze(_build_nodes(sketches))
    edges = freeze(_build_edges(documents, nodes, forest, block_nodes))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_components = (
        nodes.drop("branches")
        .join(degrees, "node", "left")
        .join(find_connected_components(edges), "node", "left")
    )
    n_links = (F.col("n_copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")
    component = F.coalesce("parent", "node").alias("component")
    return sketches.select("key", "digest"), with_components.select(
        "digest", "key", "n_copies", n_links, component
    )


def with_similarity_classes(
    documents: DataFrame,
    forest: MinHashForest = MinHashForest(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``n_links``, the number of other rows at or above the similarity threshold.

    A class is a connected component of the similarity graph, identified by its minimum ``doc_id`` (null if it has
    none). Matching ignores case and ASCII punctuation. A text shorter than one shingle matches only texts with the same
    words, and a text without words matches only texts with the same characters. Null text is treated as empty, and long
    texts are never truncated. Identical rows count as ordinary duplicates. Existing columns with the same names as the
    output columns are replaced.
    """
    row_digests, nodes = _similarity_join(documents, forest, block_nodes)
    nodes = freeze(nodes)
    classes = nodes.groupBy("component").agg(
        F.min("key.doc_id").alias("class_id"), F.sum("n_copies").alias("class_size")
    )
    output_cols = ["class_id", "class_size", "n_links"]
    node_classes = lookup(nodes, classes, "component", salt="digest").select(
        "digest", *output_cols
    )
    return join_results(
        documents,
        lookup(row_digests.distinct(), node_classes, "digest", salt="key").select(
            "key", *output_cols
        ),
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: MinHashForest = MinHashForest(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep one row per similarity class (see ``with_similarity_classes``), with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered first. Ties are broken by a hash of the text.
    """
    _, nodes = _similarity_join(documents, forest, block_nodes)
    return select_one_per_key(
        documents, nodes.groupBy("component").agg(F.min("key").alias("key"))
    )
