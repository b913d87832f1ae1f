"""Compute exact token counts with an Arrow UDF that returns only lengths.

Texts are split into *chunks* at boundaries that no token crosses, so long texts are tokenized incrementally and
repeated chunks are encoded once. Uncached chunks are encoded in batches of roughly equal byte size, and their token
ids are discarded immediately.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import batch_by_bytes, get_bytes_and_offsets
from postlens.llm.documents import text

ENCODE_BYTES = 2**16
# Per-task token count cache limits: the number of entries and the maximum length of a cached chunk.
_REMEMBERED, _SHORT_PIECE = 2**19, 64

_PROBE_TEXT = "One two,  three's \n\nfour\tfive 12 345 (six) -- é ü\n<|endoftext|> 七。\n八 <s> nine.\nTen \n end "
# Lead bytes of ASCII control characters and of UTF-8 blocks containing whitespace, except the ideographic space.
_MAY_BE_BLANK = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xEF])
_IDEOGRAPHIC_SPACE = "\u3000".encode()


class _JsonTokenizer:
    """Adapter for a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    def tokens(self) -> list[str]:
        return self._model.decode_batch(
            [[token_id] for token_id in self._model.get_vocab().values()], False
        )

    def lengths(self, chunks: list[str], continued: bool) -> list[int]:
        return [
            len(encoding)
            for encoding in self._model.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]


class _SentencePiece:
    """Adapter for a ``sentencepiece`` model."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)

    def tokens(self) -> list[str]:
        return [
            self._model.id_to_piece(token_id).replace("\u2581", " ")
            for token_id in range(len(self._model))
        ]

    def lengths(self, chunks: list[str], continued: bool) -> list[int]:
        # SentencePiece prepends a space to every input, so strip the leading space from continuation chunks.
        inputs = [chunk.removeprefix(" ") for chunk in chunks] if continued else chunks
        return [len(ids) for ids in self._model.encode(inputs, num_threads=1)]


_FORMATS = {".json": _JsonTokenizer, ".model": _SentencePiece}


def split_at_separators(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each separator between two visible characters. Return the chunks and their row indices."""
    data, offsets = get_bytes_and_offsets(texts)

    def is_visible(starts: np.ndarray) -> np.ndarray:
        space_matches = [
            data.take(starts + i, mode="clip") == byte
            for i, byte in enumerate(_IDEOGRAPHIC_SPACE)
        ]
        return ~_MAY_BE_BLANK[data[starts]] & ~np.logical_and.reduce(space_matches)

    is_boundary = np.append(np.isin(data, list(separators), kind="sort"), False)
    is_boundary[offsets] = is_boundary[offsets - 1] = False
    candidates = np.flatnonzero(is_boundary)
    prev_char_starts = candidates - 1
    for _ in range(3):
        prev_char_starts -= data[prev_char_starts] >> 6 == 0b10
    is_boundary[candidates] = is_visible(prev_char_starts) & is_visible(candidates + 1)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return chunks, np.arange(len(texts)).repeat(
        np.diff(np.searchsorted(starts, offsets))
    )


class TokenCounter:
    """Counts tokens in batches of texts within a single task."""

    def __init__(
        self,
        tokenizer: _JsonTokenizer | _SentencePiece,
        separators: bytes,
        batch_bytes: int,
    ) -> None:
        self._tokenizer = tokenizer
        self._separators = separators
        self._encode_bytes = batch_bytes
        self._known: dict[str, int] = {}

    def _encode(self, chunks: pa.Array, continued: bool) -> np.ndarray:
        batches = batch_by_bytes(chunks, self._encode_bytes)
        return np.array(
            [
                n
                for batch in batches
                for n in self._tokenizer.lengths(batch.to_pylist(), continued)
            ],
            int,
        )

    def _recall_or_encode(self, chunks: pa.Array) -> np.ndarray:
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        lengths = np.array([self._known.get(chunk, -1) for chunk in distinct], int)
        cache_misses = np.flatnonzero(lengths < 0)
        lengths[cache_misses] = self._encode(
            encoded.dictionary.take(cache_misses), continued=True
        )
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new_entries = zip(
            distinct[cache_misses], lengths[cache_misses].tolist(), strict=True
        )
        self._known.update(
            (chunk, length)
            for chunk, length in new_entries
            if len(chunk) <= _SHORT_PIECE
        )
        return lengths[encoded.indices.to_numpy()]

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks, rows = split_at_separators(texts, self._separators)
        is_first_chunk = np.diff(rows, prepend=-1) > 0
        lengths = np.zeros(len(chunks), int)
        lengths[is_first_chunk] = self._encode(
            chunks.filter(is_first_chunk), continued=False
        )
        lengths[~is_first_chunk] = self._recall_or_encode(
            chunks.filter(~is_first_chunk)
        )
        return np.bincount(rows, lengths, len(texts)).astype(np.int64)


def find_safe_separators(tokenizer: _JsonTokenizer | _SentencePiece) -> bytes:
    """Return the separators (space, newline) that are safe to split on.

    A separator is safe if it never follows a non-whitespace character within a token and splitting on it preserves
    the token count of the probe text.
    """
    tokens = tokenizer.tokens()
    expected = tokenizer.lengths([_PROBE_TEXT], continued=False)

    def is_safe(separator: str) -> bool:
        actual = TokenCounter(tokenizer, separator.encode(), ENCODE_BYTES).count(
            pa.array([_PROBE_TEXT])
        )
        return actual.tolist() == expected and not any(
            map(re.compile(rf"\S{separator}").search, tokens)
        )

    return "".join(filter(is_safe, " \n")).encode()


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, batch_bytes: int = ENCODE_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` (the token count of the full text, without adding special tokens).

    ``tokenizer_file`` is a local ``.json`` or ``.model`` file that is sent to the executors. Special token strings in a
    text get the library's default handling. Null and empty texts have zero tokens. Texts are never truncated, and a
    segment with no safe boundary is encoded as one chunk. Rows are processed independently, without a shuffle.
    Existing columns with the same names are overwritten.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _FORMATS:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_FORMATS)}, unlike {path.name}"
        )
    tokenizer_cls = _FORMATS[path.suffix]
    content = path.read_bytes()
    separators = find_safe_separators(tokenizer_cls(content))

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_cls(content), separators, batch_bytes)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [counter.count(batch) for batch in batch_by_bytes(texts)]
                )
            )

    count_udf = F.arrow_udf(count_tokens, "bigint").asNondeterministic()
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(text()).cast("bigint"),
            "n_tokens": count_udf(text()),
        }
    )
