"""Text helpers for Arrow UDFs: size-based batching, tokenization and dictionary encoding."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm.documents import text

# Approximate bytes of text processed per batch, which bounds each task's memory usage.
BATCH_BYTES = 2**21

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split texts in order into one or more batches, each smaller than ``batch_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (
        texts[start:end] for start, end in zip(boundaries, boundaries[1:], strict=False)
    )


def per_text(batch_fn: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``batch_fn`` to batches of texts in an Arrow UDF, returning one value per document."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in batch_by_bytes(texts)])

    udf = F.arrow_udf(apply_in_batches, return_type)
    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    return udf.asNondeterministic()(text())


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each string's start offset, followed by the final end offset."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed, collision-free 64-bit hash of each integer."""
    return pd.util.hash_array(values.astype(np.uint64, copy=False))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens in input order. ``ids`` index into ``vocabulary`` and ``rows`` into the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def as_written(cls, texts: pa.Array) -> TokenBatch:
        """Tokenize on whitespace, preserving case and punctuation."""
        token_lists = pc.utf8_split_whitespace(texts)
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        row_indices = (
            token_lists.value_parent_indices()
            .filter(is_non_empty)
            .to_numpy()
            .astype(np.int64)
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            row_indices,
            len(texts),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> TokenBatch:
        """Lowercase the texts and tokenize on whitespace and ASCII punctuation."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        normalized = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
        return cls.as_written(
            pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), normalized
            )
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-token ``values`` for each text, or count its tokens if ``values`` is omitted."""
        return np.bincount(self.rows, values, self.n_texts)

    def ngrams(self, token_hashes: np.ndarray, n: int) -> np.ndarray:
        """Hash the n-gram starting at each token, truncating n-grams at the end of their text."""
        ngram_hashes = token_hashes.copy()
        for offset in range(1, n):
            ngram_hashes = hash_integers(ngram_hashes)
            ngram_hashes[:-offset] += token_hashes[offset:] * (
                self.rows[offset:] == self.rows[:-offset]
            )
        return ngram_hashes
