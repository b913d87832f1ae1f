from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import functions as F

from postlens.llm import arrays, spans
from postlens.llm.spans import Detector
from postlens.session import create_small_dataframe
from tests.llm import corpus


def test_prefix_scan_returns_cumulative_sums_for_varying_lengths(spark):
    inputs = [[(7 * i) % 11 for i in range(n)] for n in range(20)]
    df = create_small_dataframe(
        spark, [(numbers,) for numbers in inputs], "numbers array<int>"
    )
    for numbers, totals in df.select(
        "numbers", arrays.prefix_scan(F.col("numbers"))
    ).collect():
        assert totals == list(accumulate(numbers))


def test_offsets_use_code_points_and_replacement_preserves_unmatched_text(spark):
    texts = ["", "12", "a\U0001f600b 345é\n6", "\ufeff1\ufeff2\x00", "none"]
    spans_col = Detector("number", "[0-9]+").find(F.col("text"))
    masked_col = spans.replace_spans(F.col("text"), spans_col, lambda span: F.lit("#"))
    for text, detected_spans, masked_text in (
        corpus.make_documents(spark, texts)
        .select("text", spans_col, masked_col)
        .collect()
    ):
        assert [(span.start, span.end) for span in detected_spans] == [
            match.span() for match in re.finditer("[0-9]+", text)
        ]
        assert masked_text == re.sub("[0-9]+", "#", text)


def test_overlapping_spans_are_merged_on_replacement(spark):
    detectors = [Detector(kind, kind) for kind in ("cd", "bcde", "bc", "efg", "h")]
    spans_col = spans.find_spans(F.lit("abcdefghi"), detectors)
    replaced_col = spans.replace_spans(
        F.lit("abcdefghi"), spans_col, lambda span: F.upper(span["kind"])
    )
    row = (
        spark.range(1)
        .select(replaced_col, spans.drop_nested_spans(spans_col)["kind"])
        .first()
    )
    assert tuple(row) == ("aBCDEHi", ["bcde", "efg", "h"])
