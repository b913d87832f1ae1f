"""Per-task logic for the Jaccard join: shingling, MinHash signatures and LSH forest search.

Each tree in the forest (Bawa et al., 2005) labels a set with a MinHash signature. Two sets with similarity s share a
prefix of d values with probability s^d, so a shorter prefix improves recall at the cost of more candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from postlens.llm.batches import TokenBatch, hash_strings, hash_integers, count_values
from postlens.operators.sampling import SEED

_SHINGLES_PER_STEP = 1_024
_WORDS_PER_STEP = 2**19


@dataclass(frozen=True)
class MinHashForest:
    """Similarity criteria and the LSH forest used to find texts that meet them."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.999999
    n_trees: int = 48
    depth: int = 10
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.n_trees < 64
            and self.shingle_words > 0
            and self.depth > 0
        ):
            raise ValueError(
                f"the threshold lies in (0, 1], with 1 to 63 trees and positive sizes, unlike in {self}"
            )
        if self.chance(self.threshold, 1) < self.target_recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.target_recall} at {self.threshold}"
            )

    def chance(
        self, similarity: float | np.ndarray, prefix_length: int
    ) -> float | np.ndarray:
        """Return the probability that two sets share a prefix of the given length in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.n_trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length to search down to: the longest that meets the target recall for pairs at the threshold."""
        return max(
            n
            for n in range(1, self.depth + 1)
            if self.chance(self.threshold, n) >= self.target_recall
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than a shingle yields a single shingle. A text with no words yields the hash of its raw string.
        """
        words = TokenBatch.words(texts)
        shingles = words.ngrams(
            hash_strings(words.vocabulary)[words.ids], self.shingle_words
        )
        sets, start = [], 0
        for row, n_words in enumerate(words.per_text().tolist()):
            text_shingles = shingles[
                start : start + max(n_words - self.shingle_words + 1, 1)
            ]
            sets.append(
                count_values(text_shingles)[0]
                if n_words
                else hash_strings(texts[row : row + 1])
            )
            start += n_words
        return sets

    def labels(self, sets: list[np.ndarray], prefix_length: int) -> np.ndarray:
        """Return the first ``prefix_length`` MinHash values per set and tree, indexed by ``[set, position, tree]``."""
        hash_params = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.depth * self.n_trees), dtype=np.uint32
        )
        multipliers = hash_params[0, : prefix_length * self.n_trees] | 1
        offsets = hash_params[1, : prefix_length * self.n_trees]
        signatures = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_STEP, None].astype(np.uint32)
                    * multipliers
                )
                permuted += offsets
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures.reshape(len(sets), prefix_length, self.n_trees)

    def branches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Hash the tree index and shortest prefix into ``[set, tree]`` branch ids. Searches stay within a branch."""
        hashes = np.tile(np.arange(1, self.n_trees + 1, dtype=np.uint64), len(sets))
        for values in self.labels(sets, self.shortest_prefix).swapaxes(0, 1):
            hashes = hash_integers(hashes) + values.ravel()
        return hashes.view(np.int64).reshape(len(sets), self.n_trees)


class Tries:
    """Prefix tries stored as labels sorted within each tree. Each run with a common prefix is a trie node."""

    def __init__(self, labels: np.ndarray) -> None:
        n_sets, depth, n_trees = labels.shape
        sort_keys = np.vstack(
            [
                np.arange(n_trees).repeat(n_sets),
                labels.transpose(1, 2, 0).reshape(depth, -1),
            ]
        )
        order = np.lexsort(sort_keys[::-1])
        self._differs = np.logical_or.accumulate(
            np.diff(sort_keys[:, order], prepend=-1) != 0
        )
        self._places = np.argsort(order).reshape(n_trees, n_sets)

    def meet(
        self, left: np.ndarray, right: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return a ``[tree, left, right]`` mask of the pairs that share a prefix of ``prefix_length`` values."""
        nodes = np.cumsum(self._differs[prefix_length], dtype=np.int32)[self._places]
        return (
            nodes.take(left, axis=1)[:, :, None]
            == nodes.take(right, axis=1)[:, None, :]
        )


class JaccardBitsets:
    """Exact Jaccard similarity, using one bitset per set over the shingles that occur in at least two sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        rows = np.arange(len(sets)).repeat(self._sizes)[is_shared]
        columns = np.cumsum(counts > 1)[shingle_ids[is_shared]]
        self._bits = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            self._bits,
            (rows, columns // 64),
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )

    def jaccard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        n_common = np.zeros(len(first))
        batch_size = _WORDS_PER_STEP // self._bits.shape[1] + 1
        for start in range(0, len(first), batch_size):
            intersection = (
                self._bits[first[start : start + batch_size]]
                & self._bits[second[start : start + batch_size]]
            )
            n_common[start : start + batch_size] = np.bitwise_count(intersection).sum(
                axis=1
            )
        return n_common / (self._sizes[first] + self._sizes[second] - n_common)


def find_similar_pairs(
    forest: MinHashForest,
    sets: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    tree_masks: np.ndarray,
    cliques: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two index arrays pairing sets in ``left`` with similar, later sets in ``right`` from a different clique.

    A pair is assigned to the first tree in which it shares a branch, and is checked only if that tree's bit is set in
    the left set's ``tree_masks`` entry. No pair is therefore verified twice when branches are distributed across tasks.
    All such pairs are verified, down to the shortest prefix: even when there are many close matches, a borderline pair
    may be the only match for some text.
    """
    tries = Tries(forest.labels(sets, forest.shortest_prefix))
    shares_branch = tries.meet(left, right, forest.shortest_prefix)
    is_assigned = shares_branch.any(axis=0) & (
        tree_masks[left, None] >> shares_branch.argmax(axis=0) & 1 > 0
    )
    rows, columns = np.nonzero(
        is_assigned & (left[:, None] < right) & (cliques[left, None] != cliques[right])
    )
    first, second = left[rows], right[columns]
    is_similar = JaccardBitsets(sets).jaccard(first, second) >= forest.threshold
    return first[is_similar], second[is_similar]
