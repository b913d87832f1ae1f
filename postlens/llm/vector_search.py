"""Approximate nearest neighbour search by inner product, using an LSH forest (Bawa et al., 2005).

Each tree hashes vectors to the sign bits of random projections and is stored as a sorted array of those hashes. A query
starts at its longest prefix match in every tree. The prefix is then shortened in all trees together until a vector as
close as the current k-th best would have been found with the target probability (Aumüller et al., 2019). Recall is
therefore independent of the data's size and distribution, which only affect the fraction of vectors scored.

The index is partitioned into bounded-size segments, each with its own forest, and queries run against them in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ordering import top_k_per_group
from postlens.operators.sampling import SEED
from postlens.session import freeze

K = 20
# Approximate row limit for a vector segment or a query block. A task holds one of each in memory.
SEGMENT_ROWS = 2**16

# Minimum queries per block when adding blocks to use idle cores, to amortise the cost of rebuilding the forest.
_QUERIES_WORTH_A_FOREST = 512
# A hash takes seven bytes and is prefixed with the tree index, so one sorted array holds the whole forest.
_BITS = 56
_ROWS_PER_STEP = 1_024
_QUERIES_PER_STEP = 64

# Takes a segment's vectors, the queries, each query's own row index and k. Yields row indices and scores per query.
# Scores guaranteed to be below the k-th best may be approximate.
Scan = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


def _scores(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Equal vectors get equal scores at any position, which matmul does not guarantee."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        scores[chunk] = np.einsum("ij,j->i", vectors.take(rows[chunk], axis=0), query)
    return scores


def _estimate_scores(
    points: np.ndarray, rows: np.ndarray, unit_query: np.ndarray
) -> np.ndarray:
    """Estimate inner products in single precision, which halves memory reads."""
    estimates = np.empty(len(rows))
    for start in range(0, len(rows), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        estimates[chunk] = points.take(rows[chunk], axis=0) @ unit_query
    return estimates


def _rounding_error_bound(dimension: int, scale: float) -> float:
    """Return an upper bound on an estimated score's rounding error, if the product of norms is at most ``scale``."""
    return (dimension + 2) * float(np.finfo(np.float32).eps) * scale + np.finfo(
        np.float64
    ).tiny


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0, keepdims=True)


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand ``[start, end)`` ranges into a flat array of indices."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + (ends - np.cumsum(sizes)).repeat(sizes)


def _find_prefix_ranges(
    trees: np.ndarray, query_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end offsets of each query's prefix matches, indexed by ``[truncated bits, tree]``."""
    suffix_masks = 2 ** np.arange(_BITS + 1, dtype=np.uint64) - 1
    for offset in range(0, len(query_hashes), _QUERIES_PER_STEP):
        # Search one tree at a time for the whole batch of queries, for CPU cache locality.
        hashes = query_hashes[offset : offset + _QUERIES_PER_STEP].T[:, :, None]
        starts = np.searchsorted(trees, hashes & ~suffix_masks)
        ends = np.searchsorted(trees, hashes | suffix_masks, "right")
        yield from zip(starts.transpose(1, 2, 0), ends.transpose(1, 2, 0), strict=True)


def _iter_prefix_matches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each prefix length with its newly matched positions, longest prefix first."""
    n_matches = (ends - starts).sum(axis=1)
    prev_start = prev_end = starts[0]
    # Skip prefix lengths that add no matches.
    for level in np.flatnonzero(np.diff(n_matches, prepend=0)).tolist():
        yield _BITS - level, _expand_ranges(
            np.concatenate([starts[level], prev_end]),
            np.concatenate([prev_start, ends[level]]),
        )
        prev_start, prev_end = starts[level], ends[level]


def _pop_unvisited(rows: np.ndarray, unvisited: np.ndarray) -> np.ndarray:
    """Return the distinct unvisited ``rows`` in memory order, and clear them in the ``unvisited`` mask."""
    rows = np.sort(rows)
    is_new = unvisited.take(rows)
    is_new[1:] &= rows[1:] != rows[:-1]
    rows = rows.compress(is_new)
    unvisited.put(rows, False)
    return rows


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest. More trees reach the same recall with fewer candidates, but take longer to build."""

    n_trees: int = 96
    target_recall: float = 0.95
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (0 < self.n_trees <= 256 and 0 < self.target_recall <= 1):
            raise ValueError(
                f"a forest has 1 to 256 trees and a target recall in (0, 1], unlike {self}"
            )

    def _strings(self, points: np.ndarray) -> np.ndarray:
        """Return a ``[point, tree]`` array of hashes, each prefixed with its tree index."""
        hyperplanes = np.random.default_rng(self.seed).standard_normal(
            (points.shape[1], self.n_trees * _BITS), np.float32
        )
        packed = np.empty((len(points), self.n_trees, 8), np.uint8)
        packed[:, :, 0] = np.arange(self.n_trees)
        for start in range(0, len(points), _ROWS_PER_STEP):
            signs = (
                points[start : start + _ROWS_PER_STEP].astype(np.float32) @ hyperplanes
                > 0
            )
            packed[start : start + _ROWS_PER_STEP, :, 1:] = np.packbits(
                signs, axis=1
            ).reshape(-1, self.n_trees, 7)
        return packed.view(">u8")[:, :, 0].astype(np.uint64)

    def _grow(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the forest, returning the sorted hashes of all trees and the point index of each hash."""
        trees = self._strings(points).T.copy()
        point_indices = np.empty(trees.shape, np.int32)
        for tree, order in zip(trees, point_indices, strict=True):
            order[:] = np.argsort(tree)
            tree[:] = tree[order]
        return trees.ravel(), point_indices.ravel()

    def _chance(self, cosine: float, length: int) -> float:
        """Return the probability of a ``length``-bit prefix collision in any tree, at this cosine similarity."""
        p_same_sign = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - p_same_sign**length) ** self.n_trees

    def scan(
        self, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Index one segment, then yield the candidate rows and their scores for each query."""
        # An extra coordinate maps all vectors onto a sphere, reducing maximum inner product search to angular search.
        norms = _l2_norms(vectors)
        query_norms = _l2_norms(queries)
        max_norm = norms.max()
        extra_coord = np.sqrt(1 - (norms / max_norm) ** 2)
        points = np.hstack([vectors / max_norm, extra_coord], dtype=np.float32)
        unit_queries = np.hstack(
            [queries / query_norms, np.zeros_like(query_norms)], dtype=np.float32
        )
        trees, point_indices = self._grow(points)
        prefix_ranges = _find_prefix_ranges(trees, self._strings(unit_queries))

        scales = query_norms[:, 0] * max_norm
        for query, unit_query, ranges, self_index, scale in zip(
            queries, unit_queries, prefix_ranges, own, scales, strict=True
        ):
            candidates = []
            scores = []
            top_scores = np.empty(0)
            margin = _rounding_error_bound(len(unit_query), scale)
            unvisited = np.ones(len(vectors), bool)
            if self_index >= 0:
                unvisited[self_index] = False
            for length, matches in _iter_prefix_matches(*ranges):
                rows = _pop_unvisited(point_indices.take(matches), unvisited)
                new_scores = _estimate_scores(points, rows, unit_query) * scale
                # Compute exact scores only for rows that could enter the current top k.
                is_pruned = new_scores < (
                    top_scores[0] - margin if len(top_scores) == k else -np.inf
                )
                to_rescore = np.flatnonzero(~is_pruned)
                new_scores[to_rescore] = _scores(vectors, rows[to_rescore], query)
                candidates.append(rows)
                scores.append(new_scores)
                top_scores = np.sort(
                    np.concatenate([top_scores, new_scores[to_rescore]])
                )[-k:]
                if (
                    len(top_scores) == k
                    and self._chance(top_scores[0] / scale, length) > self.target_recall
                ):
                    break
            yield np.concatenate(candidates), np.concatenate(scores)


def _brute_force_scan(
    vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int
) -> Iterator[tuple]:
    for query, self_index in zip(queries, own, strict=True):
        candidates = np.flatnonzero(np.arange(len(vectors)) != self_index)
        yield candidates, _scores(vectors, candidates, query)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, returning ``(vec_id, embedding, dimension)``."""

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = (
        rows.filter(is_valid)
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
        .groupBy("vec_id")
    )
    return freeze(
        by_id.agg(F.min("embedding").alias("embedding")).withColumn(
            "dimension", F.size("embedding")
        )
    )


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a float64 matrix."""
    rows = rows.sort_by("vec_id")
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(rows), -1
    )


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, scan: Scan, segment_rows: int
) -> DataFrame:
    if k < 1:
        raise ValueError(f"a search returns at least one neighbour, not {k}")
    hit_dtype = np.dtype(
        [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
    )

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty(0, hit_dtype)]
        if len(segment) and len(block):
            (ids, segment_matrix), (query_ids, query_matrix) = _to_matrix(
                segment
            ), _to_matrix(block)
            self_indices = np.where(
                np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
            )
            for query_id, (candidates, scores) in zip(
                query_ids,
                scan(segment_matrix, query_matrix, self_indices, k),
                strict=True,
            ):
                top_with_ties = np.flatnonzero(
                    scores >= np.sort(scores)[-k:].min(initial=np.inf)
                )
                top_k = top_with_ties[
                    np.lexsort([candidates[top_with_ties], -scores[top_with_ties]])[:k]
                ]
                hits.append(
                    np.rec.fromarrays(
                        [
                            np.full(len(top_k), query_id),
                            ids[candidates[top_k]],
                            scores[top_k],
                        ],
                        hit_dtype,
                    )
                )
        all_hits = np.concatenate(hits)
        return pa.table({name: all_hits[name].copy() for name in hit_dtype.names})

    inputs = {
        "segment": _get_valid_vectors(vectors),
        "block": _get_valid_vectors(queries),
    }
    row_counts = {side: df.count() for side, df in inputs.items()}
    n_buckets = {
        side: max(math.ceil(n_rows / segment_rows), 1)
        for side, n_rows in row_counts.items()
    }
    cores_per_segment = (
        vectors.sparkSession.sparkContext.defaultParallelism // n_buckets["segment"]
    )
    n_buckets["block"] = max(
        n_buckets["block"],
        min(cores_per_segment, row_counts["block"] // _QUERIES_WORTH_A_FOREST),
    )

    def bucket_and_replicate(side: str, other_side: str):
        bucketed = inputs[side].withColumn(
            side, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets[side])).cast("int")
        )
        replicated = bucketed.withColumn(
            other_side,
            F.explode(F.sequence(F.lit(0), F.lit(n_buckets[other_side] - 1))),
        )
        return replicated.groupBy("dimension", "segment", "block")

    cogrouped = bucket_and_replicate("segment", "block").cogroup(
        bucket_and_replicate("block", "segment")
    )
    segment_hits = cogrouped.applyInArrow(
        search_segment, "query_id bigint, vec_id bigint, score double"
    )
    ranked = top_k_per_group(segment_hits, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = K,
    forest: LSHForest = LSHForest(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact in double precision. A
    query never matches its own id, and matches all other vectors if there are at most ``k``. Ties go to the smaller id.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids keep the vector that sorts first. Only vectors of the same dimension are compared. The result is
    empty if either input is empty.
    """
    return _search(vectors, queries, k, forest.scan, segment_rows)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = K
) -> float:
    """Compute recall@k of ``results`` against a brute-force search. Return 1 if there are no true neighbours."""
    ground_truth = _search(vectors, queries, k, _brute_force_scan, SEGMENT_ROWS)
    joined = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("met")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("met"), F.count("*")), F.lit(1.0))
    ).first()[0]
