"""Word2vec for a vocabulary of any size, in one scan and two shuffles.

Spark's Word2Vec collects the vocabulary and broadcasts it to every executor, but one-off links and misspellings
make the vocabulary of posts unbounded. Here the vocabulary always stays in a distributed table. Each task
runs skip-gram with negative sampling (Mikolov et al., 2013) on its own *shard* of the text, and Spark averages
each token's vectors across shards. Vectors are initialised from the token's hash, so all shards share the same
initialisation, and their results are aligned well enough to be averaged. Posts are hash-partitioned into shards,
so the vectors are independent of the file layout and the cluster.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.models.features import row_hash
from postlens.operators.sampling import SEED
from postlens.session import get_shuffle_partitions

VECTOR_SIZE = 3
WINDOW_SIZE = 5
EPOCHS = 2
LEARNING_RATE = 0.4

# A task trains on about this many token occurrences at a time, which bounds its memory use.
SHARD_TOKENS = 2**17

_TOKENS_PER_POST = 16
_STEPS_PER_EPOCH = 256
_MAX_COMPONENT = 6.0

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _init_vectors(vocabulary: pa.Array, vector_size: int, seed: int) -> np.ndarray:
    """Initialise word and context vectors to small values from the token and seed alone; one column per token."""
    hashes = pd.util.hash_array(
        vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    multipliers = (
        np.random.default_rng(seed).integers(
            2**64, size=(2, vector_size, 1), dtype=np.uint64
        )
        | 1
    )
    return ((hashes * multipliers / 2**64 - 0.5) / vector_size).astype(np.float32)


def _build_context_pairs(post_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and context positions of all token pairs at most ``WINDOW_SIZE`` apart in the same post."""
    left = [
        np.flatnonzero(post_idx[gap:] == post_idx[:-gap]).astype(np.int32)
        for gap in range(1, WINDOW_SIZE + 1)
    ]
    right = [positions + gap for gap, positions in enumerate(left, 1)]
    return np.concatenate(left + right), np.concatenate(right + left)


def _iter_minibatches(
    n_pairs: int, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each minibatch's pair indices and the fraction of training remaining, reshuffling every epoch."""
    for epoch in range(EPOCHS):
        order = rng.permutation(n_pairs)
        for start in range(0, n_pairs, batch_size):
            yield order[start : start + batch_size], 1 - (
                epoch + start / n_pairs
            ) / EPOCHS


def _chance(word_vectors: np.ndarray, context_vectors: np.ndarray) -> np.ndarray:
    """Return the sigmoid of the dot products: the predicted probability that each word-context pair is positive."""
    return 0.5 + 0.5 * np.tanh(0.5 * (word_vectors * context_vectors).sum(axis=0))


def _train_shard(posts: pa.ListArray, vector_size: int, seed: int) -> pa.Table:
    """Train skip-gram on one shard and return ``(token, c, vector)`` for each of its tokens."""
    encoded = posts.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    post_idx = posts.value_parent_indices().to_numpy().astype(np.int32)
    counts = np.bincount(token_ids)
    word_vectors, context_vectors = _init_vectors(encoded.dictionary, vector_size, seed)
    centre_pos, context_pos = _build_context_pairs(post_idx)
    batch_size = max(len(centre_pos) // _STEPS_PER_EPOCH, 2)
    # Context tokens closer to the centre token get higher weights.
    weights = (
        (WINDOW_SIZE + 1 - np.abs(centre_pos - context_pos)) / WINDOW_SIZE
    ).astype(np.float32)
    # A frequent token occurs in many pairs per minibatch. Their gradients accumulate, so lower its learning rate.
    learning_rates = (
        LEARNING_RATE / (1 + LEARNING_RATE * batch_size * counts / len(token_ids))
    ).astype(np.float32)

    for batch, decay in _iter_minibatches(
        len(centre_pos), batch_size, np.random.default_rng(seed)
    ):
        word_ids = token_ids[centre_pos[batch]]
        context_ids = token_ids[context_pos[batch]]
        scale = decay * weights[batch]
        word = word_vectors.take(word_ids, axis=1).clip(-_MAX_COMPONENT, _MAX_COMPONENT)
        context = context_vectors.take(context_ids, axis=1).clip(
            -_MAX_COMPONENT, _MAX_COMPONENT
        )
        # The pairs are in random order, so each uses the previous pair's context as its negative sample.
        negative = np.roll(context, 1, axis=1)
        pos_error = 1 - _chance(word, context)
        neg_error = _chance(word, negative)
        word_updates = (pos_error * context - neg_error * negative) * (
            scale * learning_rates[word_ids]
        )
        context_updates = (pos_error * word - np.roll(neg_error * word, -1, axis=1)) * (
            scale * learning_rates[context_ids]
        )
        for axis in range(vector_size):
            np.add.at(word_vectors[axis], word_ids, word_updates[axis])
            np.add.at(context_vectors[axis], context_ids, context_updates[axis])

    vectors = pa.ListArray.from_arrays(
        np.arange(0, word_vectors.size + 1, vector_size), word_vectors.T.ravel()
    )
    return pa.table({"token": encoded.dictionary, "c": counts, "vector": vectors})


def _pack_tokens(tokenized: DataFrame) -> DataFrame:
    """Return ``(lot, n_tokens, line, tokens)``, joining the tokens into one string to reduce shuffle size.

    ``tokens`` is null unless the array would not round-trip through ``line``, as with an empty array.
    """
    packed = tokenized.select(
        row_hash(tokenized), "tokens", F.array_join("tokens", " ").alias("line")
    )
    fallback = F.when(F.split("line", " ") != F.col("tokens"), F.col("tokens"))
    return packed.select(
        "lot", F.size("tokens").alias("n_tokens"), "line", fallback.alias("tokens")
    )


def _unpack_tokens(shard: pa.Table) -> pa.ListArray:
    fallback = shard["tokens"].combine_chunks()
    return pc.coalesce(
        fallback,
        pc.split_pattern(shard["line"].combine_chunks(), " ").cast(fallback.type),
    )


def train_token_vectors(
    tokenized: DataFrame,
    vector_size: int = VECTOR_SIZE,
    seed: int = SEED,
    shard_tokens: int = SHARD_TOKENS,
    n_rows: int | None = None,
) -> DataFrame:
    """Return ``(token, c, vector)`` for every token in ``tokens``, with no minimum count. Training is deterministic.

    Pass ``n_rows`` if the row count is already known, to avoid an extra scan.
    """

    def train_group(shard: pa.Table) -> pa.Table:
        return _train_shard(_unpack_tokens(shard.sort_by("lot")), vector_size, seed)

    n_rows = tokenized.count() if n_rows is None else n_rows
    n_shards = max(math.ceil(n_rows * _TOKENS_PER_POST / shard_tokens), 1)
    shard = F.pmod("lot", F.lit(n_shards)).cast("int")
    sharded = _pack_tokens(tokenized).withColumn("shard", shard)
    # Long posts or many duplicates can make a shard too large, in which case it is trained in several parts.
    running_window = (
        Window.partitionBy("shard")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parts = sharded.repartitionById(
        get_shuffle_partitions(tokenized.sparkSession), "shard"
    ).withColumn(
        "part", F.floor(F.sum("n_tokens").over(running_window) / (4 * shard_tokens))
    )
    per_shard = parts.groupBy("shard", "part").applyInArrow(
        train_group, "token string, c bigint, vector array<float>"
    )
    mean = F.array(
        *(
            F.sum(F.col("vector")[axis].cast("double") * F.col("c")) / F.sum("c")
            for axis in range(vector_size)
        )
    )
    # Round to single precision, which matches training and masks differences caused by summation order.
    rounded = mean.cast("array<float>").cast("array<double>")
    return per_shard.groupBy("token").agg(
        F.sum("c").alias("c"), rounded.alias("vector")
    )
