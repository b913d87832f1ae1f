from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlens.llm import queries, token_counts
from postlens.llm.batches import batch_by_bytes
from tests import tools
from tests.llm import corpus

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u3000",
    "\u2003",
    "\u2581",
    "\x85",
    "\x1c",
    "\x00",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    ".",
    "the",
    "Word",
    "é",
    "\u0301",
    "42",
    "七",
    "の",
    "\U0001f600",
    "<|endoftext|>",
    "<s>",
    "--",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_file(name)).encode(texts),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(tokenizer_file(name)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3_000)
    ] + [corpus.generate_text(20_000, 1)]
    counts_df = token_counts.with_token_counts(
        corpus.make_documents(spark, texts).coalesce(1), tokenizer_file(name), 512
    )
    assert [
        row.n_tokens for row in corpus.collect_sorted(counts_df)
    ] == reference_token_counts(name, texts)


def test_document_token_counts_match_reference_tokenizer(spark):
    texts = [row["text"] for row in corpus.read_fixture_rows("documents", "sf0.001")]
    counts = reference_token_counts("byte_bpe_50k.json", texts)
    expected = [(i, len(texts[i].encode()), n, n > 512) for i, n in enumerate(counts)]
    tools.assert_rows_equal(
        queries.document_token_counts(spark, tools.get_fixture_dir("sf0.001")), expected
    )


def test_texts_are_split_only_at_separators_between_visible_characters():
    chunks, row_indices = token_counts.split_at_separators(
        pa.array(["skipped", "a b  c\nd ", "", " é の\u3000 x"])[1:], b" \n"
    )
    assert chunks.to_pylist() == ["a", " b  c", "\nd ", " é", " の\u3000 x"]
    assert row_indices.tolist() == [0, 0, 0, 2, 2]


def test_batches_are_balanced_by_bytes():
    batches = batch_by_bytes(pa.array(["ab", "cd", "x" * 9, "é", "", "f", "g"]), 4)
    assert [batch.to_pylist() for batch in batches] == [
        ["ab", "cd"],
        ["x" * 9],
        ["é", "", "f"],
        ["g"],
    ]


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(ValueError, match="tokenizer file"):
        token_counts.with_token_counts(corpus.make_documents(spark, []), "ranks.txt")
