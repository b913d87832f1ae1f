"""Feature extraction for the quality classifier: token ratios for its labellers and hashed features for its scorer."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.batches import (
    TokenBatch,
    hash_strings,
    get_bytes_and_offsets,
    hash_integers,
    count_values,
)
from postlens.llm.training import SparseMatrix

FEATURE_BITS = 18

_BYTES = np.arange(256)
_IS_PUNCTUATION = np.isin(_BYTES, list(string.punctuation.encode()))
_IS_SYMBOL = np.isin(_BYTES, list(b"#$%&*+<=>@[\\]^_`{|}~"))
_IS_EXCLAMATION_OR_QUESTION = np.isin(_BYTES, list(b"!?"))
_IS_SENTENCE_END = np.isin(_BYTES, list(b".!?"))
_IS_DIGIT = np.isin(_BYTES, list(string.digits.encode()))


@dataclass(frozen=True)
class TextSignals:
    """Quality signals with one value per text. All fields after the first two are fractions of the text's tokens."""

    n_tokens: np.ndarray
    marks_per_token: np.ndarray
    # Tokens that contain symbols or multiple exclamation or question marks.
    noisy: np.ndarray
    capitals: np.ndarray
    # plain: words that are neither noisy nor all caps. short, stops: plain words that are short or end a sentence.
    plain: np.ndarray
    short: np.ndarray
    stops: np.ndarray
    # commonest: the most frequent token. stutters: consecutive duplicates. echoes: tokens starting a repeated trigram.
    commonest: np.ndarray
    stutters: np.ndarray
    echoes: np.ndarray
    # Plain tokens whose next token, if any, is also plain, excluding consecutive duplicates and repeated trigrams.
    fresh: np.ndarray


class TokenizedTexts:
    """A batch of texts, tokenized without normalisation."""

    def __init__(self, texts: pa.Array) -> None:
        self._tokens = tokens = TokenBatch.as_written(texts)
        self._data, self._edges = get_bytes_and_offsets(tokens.vocabulary)
        self._n_tokens = tokens.per_text()
        self._is_upper = pc.utf8_is_upper(tokens.vocabulary).to_numpy(
            zero_copy_only=False
        )
        self._n_letters = self._total(
            ~_IS_PUNCTUATION & ~_IS_DIGIT & (_BYTES >> 6 != 0b10)
        )
        self._occurrences = tokens.rows << 32 | tokens.ids
        self._stutters = np.diff(self._occurrences, prepend=-1) == 0
        # Dictionary ids are assigned in order of first occurrence, so an id that is not a new maximum is a repeat.
        trigram_ids = (
            pa.array(tokens.ngrams(hash_integers(self._occurrences + 1), 3))
            .dictionary_encode()
            .indices.to_numpy()
        )
        self._echoes = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0

    def _total(self, byte_values: np.ndarray) -> np.ndarray:
        """Look up each byte in ``byte_values`` and return the sum for each distinct token."""
        return np.add.reduceat(
            byte_values[self._data], self._edges[:-1], dtype=np.uint64
        )

    def signals(self) -> TextSignals:
        tokens, ids = self._tokens, self._tokens.ids
        is_noisy = (self._total(_IS_SYMBOL) > 0) | (
            self._total(_IS_EXCLAMATION_OR_QUESTION) > 1
        )
        is_all_caps = self._is_upper & (self._n_letters > 1)
        is_plain = (self._n_letters > 0) & ~is_noisy & ~is_all_caps
        next_is_plain = np.roll(is_plain[ids], -1) | (
            np.diff(tokens.rows, append=-1) != 0
        )
        per_token = {
            "marks_per_token": self._total(_IS_PUNCTUATION).astype(float)[ids],
            "noisy": is_noisy[ids],
            "capitals": is_all_caps[ids],
            "plain": is_plain[ids],
            "short": (is_plain & (self._n_letters <= 3))[ids],
            "stops": (is_plain & (self._total(_IS_SENTENCE_END) > 0))[ids],
            "fresh": is_plain[ids] & next_is_plain & ~self._stutters & ~self._echoes,
            "stutters": self._stutters,
            "echoes": self._echoes,
        }
        totals = {name: tokens.per_text(values) for name, values in per_token.items()}
        occurrences, counts = count_values(self._occurrences)
        totals["commonest"] = np.zeros(tokens.n_texts, np.int64)
        np.maximum.at(totals["commonest"], occurrences >> 32, counts)
        return TextSignals(
            self._n_tokens,
            **{name: total / self._n_tokens.clip(1) for name, total in totals.items()},
        )

    def features(self) -> SparseMatrix:
        """Return hashed token, word shape, shape bigram and repetition features, as ``sqrt(count / n_tokens)``."""
        tokens = self._tokens
        is_title = pc.utf8_is_title(tokens.vocabulary).to_numpy(zero_copy_only=False)
        flags = (
            (self._n_letters > 0)
            + 2 * self._is_upper
            + 4 * is_title
            + 8 * (self._total(_IS_DIGIT) > 0)
        )
        shapes = hash_integers(
            self._total(hash_integers(_BYTES) * _IS_PUNCTUATION)
            + flags.astype(np.uint64)
            + 16
        )[tokens.ids]
        repeats = hash_integers(np.arange(1, 5))[self._stutters + 2 * self._echoes]
        feature_groups = (
            hash_strings(tokens.vocabulary)[tokens.ids],
            shapes,
            tokens.ngrams(shapes, 2),
            repeats,
        )
        flat_indices = [
            tokens.rows << FEATURE_BITS
            | (hashes >> (64 - FEATURE_BITS)).astype(np.int64)
            for hashes in feature_groups
        ]
        distinct, counts = count_values(np.concatenate(flat_indices))
        rows = (distinct >> FEATURE_BITS).astype(np.int32)
        columns = (distinct % 2**FEATURE_BITS).astype(np.int32)
        return SparseMatrix(
            rows,
            columns,
            np.sqrt(counts / self._n_tokens[rows]).astype(np.float32),
            tokens.n_texts,
        )
