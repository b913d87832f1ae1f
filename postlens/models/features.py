"""Features that require no fitting: tokens and hashed token counts."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text

N_HASHED_FEATURES = 2**18


def with_tokens(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into the ``tokens`` column used by all models."""
    return df.withColumn("tokens", text.tokens())


def row_hash(tokenized: DataFrame) -> Column:
    """Return ``lot``, a hash of ``tokens`` and ``id`` (if present) used as a partition and sort key."""
    return F.xxhash64(
        *(name for name in ("id", "tokens") if name in tokenized.columns)
    ).alias("lot")


def build_hashing_tf() -> HashingTF:
    """Build the stage that converts ``tokens`` into ``features``, a sparse vector of counts."""
    return HashingTF(
        numFeatures=N_HASHED_FEATURES, inputCol="tokens", outputCol="features"
    )


def with_hashed_counts(tokenized: DataFrame) -> DataFrame:
    """Add the sparse vector of token counts as two array columns: ascending ``indices`` and their ``counts``."""
    sparse_vector = F.unwrap_udt("features")
    array_cols = {
        "indices": sparse_vector["indices"],
        "counts": sparse_vector["values"].cast("array<int>"),
    }
    return (
        build_hashing_tf().transform(tokenized).withColumns(array_cols).drop("features")
    )
