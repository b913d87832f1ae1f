"""Post embeddings computed as the mean of their token vectors, for a vocabulary of any size.

The vocabulary is split in two by token frequency:

* The *core* holds the most frequent tokens, at most ``max_core`` of them. It is broadcast, so frequent tokens are
  never join keys. If the whole vocabulary fits in the core, embedding needs no shuffle.
* The *tail* holds all other tokens. It stays in a distributed table and is looked up with a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.features import with_tokens
from postlens.models.skipgram import VECTOR_SIZE, train_token_vectors
from postlens.operators.lookups import (
    find_count_threshold,
    lookup,
    prefilter_by_key_hash,
)
from postlens.operators.sampling import SEED
from postlens.session import freeze
from postlens.sources.files import FileSystemClient

# Each core token takes a 64-bit hash and three floats regardless of its length: 20 MB in total.
MAX_CORE = 2**20

_TABLE = "token string, c bigint, vector array<double>"


def _broadcast_core_vectors(core: DataFrame) -> Broadcast:
    """Broadcast an index of the core token hashes and a matrix of their vectors, with one row per hash."""
    arrow_table = core.select(
        F.xxhash64("token"), F.col("vector").cast("array<float>")
    ).toArrow()
    hashes, vectors = (column.combine_chunks() for column in arrow_table.columns)
    keys, row_idx = np.unique(hashes.to_numpy(), return_index=True)
    matrix = vectors.flatten().to_numpy().reshape(-1, VECTOR_SIZE)
    return core.sparkSession.sparkContext.broadcast((pd.Index(keys), matrix[row_idx]))


def _sum_core_vectors(core: Broadcast, tokens: str) -> Column:
    """Return a struct of the sum of a row's core vectors (``total``) and its non-core token positions (``lacks``)."""

    @F.arrow_udf("total array<double>, lacks array<int>")
    def sum_vectors(token_hashes: pa.Array) -> pa.Array:
        keys, vectors = core.value
        n_rows = len(token_hashes)
        vector_size = vectors.shape[1]
        # One entry per token occurrence: its row, its position in that row, and its index in the core.
        flat_hashes = token_hashes.flatten().to_numpy()
        lengths = token_hashes.value_lengths().to_numpy()
        row = np.repeat(np.arange(n_rows), lengths)
        position = (
            np.arange(len(flat_hashes)) - (lengths.cumsum() - lengths)[row]
        ).astype(np.int32)
        core_idx = keys.get_indexer(flat_hashes)
        found = core_idx >= 0

        totals = np.stack(
            [
                np.bincount(row[found], axis, n_rows)
                for axis in vectors[core_idx[found]].T
            ],
            1,
            dtype=float,
        )
        total = pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * vector_size, totals.ravel()
        )
        missing = pa.ListArray.from_arrays(
            row[~found].searchsorted(np.arange(n_rows + 1)), position[~found]
        )
        return pa.StructArray.from_arrays([total, missing], ["total", "lacks"])

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and re-evaluate it.
    return sum_vectors.asNondeterministic()(
        F.transform(tokens, lambda token: F.xxhash64(token))
    )


class WordVectors:
    """An embedding lookup table backed by materialised ``(token, c, vector)`` rows."""

    def __init__(self, core: DataFrame, tail: DataFrame | None) -> None:
        self.core, self.tail = core, tail
        self._shipped = _broadcast_core_vectors(core)

    @classmethod
    def of(cls, vectors: DataFrame, max_core: int = MAX_CORE) -> WordVectors:
        """Split a materialised table of vectors into core and tail."""
        min_count = find_count_threshold(vectors, max_core)
        in_core = F.col("c") >= min_count
        return cls(
            vectors.where(in_core), vectors.where(~in_core) if min_count else None
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordVectors:
        """Load saved vectors. The tail is read lazily, so the directory must exist for as long as it is in use."""
        reader = spark.read.schema(_TABLE)
        has_tail = FileSystemClient(spark).exists(f"{path}/tail")
        return cls(
            reader.parquet(f"{path}/core"),
            reader.parquet(f"{path}/tail") if has_tail else None,
        )

    def save(self, path: str) -> None:
        """Write the vectors to a new directory as plain Parquet tables."""
        self.core.write.parquet(f"{path}/core")
        if self.tail is not None:
            self.tail.write.parquet(f"{path}/tail")

    def table(self) -> DataFrame:
        """Return ``(token, c, vector)`` for every token."""
        return self.core if self.tail is None else self.core.unionByName(self.tail)

    def _add_tail(self, summed: DataFrame) -> DataFrame:
        """Add the tail vectors of the ``_rare`` tokens to ``_total``, and their count to ``n_known``.

        Rows without a rare token bypass the join. The others get a unique row id, which keeps duplicate texts separate
        and salts the join against skew from a burst of one new token. They are materialised because a retried task
        might assign different ids.
        """
        has_rare = F.size("_rare") > 0
        with_row_id = freeze(
            summed.where(has_rare).withColumn("_row", F.monotonically_increasing_id())
        )
        rare_tokens = with_row_id.select("_row", F.explode("_rare").alias("token"))
        total = F.array(*(F.sum(F.col("vector")[axis]) for axis in range(VECTOR_SIZE)))
        tail_sums = (
            lookup(
                rare_tokens,
                prefilter_by_key_hash(self.tail, rare_tokens, "token"),
                "token",
                salt="_row",
            )
            .groupBy("_row")
            .agg(F.count("*").cast("int").alias("_n_tail"), total.alias("_tail"))
        )
        combined_sums = (
            F.col("_total")[axis] + F.zeroifnull(F.col("_tail")[axis])
            for axis in range(VECTOR_SIZE)
        )
        with_tail = with_row_id.join(tail_sums, "_row", "left").withColumns(
            {
                "_total": F.array(*combined_sums),
                "n_known": F.col("n_known") + F.zeroifnull("_n_tail"),
            }
        )
        return summed.where(~has_rare).unionByName(with_tail.select(*summed.columns))

    def embed(self, tokenized: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``n_tokens``, ``n_known`` and the mean ``vector``.

        Out-of-vocabulary tokens add nothing to the sum, but still count in the denominator.
        """
        passthrough_cols = [name for name in tokenized.columns if name != "tokens"]
        summed = tokenized.withColumn(
            "_core", _sum_core_vectors(self._shipped, "tokens")
        ).select(
            *passthrough_cols,
            F.size("tokens").alias("n_tokens"),
            (F.size("tokens") - F.size("_core.lacks")).alias("n_known"),
            F.col("_core.total").alias("_total"),
            F.transform(
                "_core.lacks", lambda position: F.get("tokens", position)
            ).alias("_rare"),
        )
        if self.tail is not None:
            summed = self._add_tail(summed)
        mean = F.array(
            *(
                F.col("_total")[axis] / F.greatest("n_tokens", F.lit(1))
                for axis in range(VECTOR_SIZE)
            )
        )
        return summed.select(
            *passthrough_cols, "n_tokens", "n_known", mean.alias("vector")
        )

    def with_features(self, tokenized: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``features``, the mean embedding as a Spark ML vector."""
        embedded = self.embed(tokenized).withColumn(
            "features", array_to_vector("vector")
        )
        return embedded.drop("n_tokens", "n_known", "vector")


def learn_from_text(
    posts: DataFrame,
    max_core: int = MAX_CORE,
    seed: int = SEED,
    n_rows: int | None = None,
) -> WordVectors:
    """Train a vector for every token in the ``text`` column. Pass ``n_rows`` to skip counting the posts."""
    return WordVectors.of(
        freeze(train_token_vectors(with_tokens(posts), seed=seed, n_rows=n_rows)),
        max_core,
    )
