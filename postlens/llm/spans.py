"""Find and replace text spans with Spark expressions, in time roughly linear in the text length.

A *span* is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm.arrays import let, prefix_scan

# UTF-32 decoding strips a leading byte order mark, so prepend one to each slice to preserve any BOM in the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def span(start: Column, end: Column, kind: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


@dataclass(frozen=True)
class Detector:
    """Detects one kind of span using a Java regex and a match predicate. The regex must not match the empty string."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)
    # Prefilter substring that every match contains. The regex is skipped for texts without it.
    mark: str = ""

    def find(self, text: Column) -> Column:
        """Return ``(start, end, kind, match)`` for the leftmost non-overlapping matches, filtered by ``accepts``."""

        def build_span(match: Column, end: Column) -> Column:
            return span(end - F.length(match), end, F.lit(self.kind)).withField(
                "match", match
            )

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            ends = prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
                )
            )
            accepted = F.filter(
                F.zip_with(matches, ends, build_span),
                lambda s: self.accepts(s["match"]),
            )
            return F.when(F.size(matches) > 0, accepted).otherwise(F.array())

        return let(
            F.when(
                text.contains(self.mark),
                F.regexp_extract_all(text, F.lit(self.pattern), 0),
            ),
            locate_matches,
        )


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Concatenate the spans from all detectors, in detector order. Spans of different kinds may overlap."""
    return F.concat(*(detector.find(text) for detector in detectors))


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` gets a substring without scanning earlier text."""

    def make_slicer(encoded: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return slice_text

    return let(F.encode(text, "UTF-32"), lambda encoded: body(make_slicer(encoded)))


def _with_sorted_spans(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Return ``body(sorted_spans, max_ends)``, with spans sorted by start offset, then longest first.

    ``max_ends[i]`` is the maximum end offset of the first ``i`` spans.
    """
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], -s["end"], s.alias("span"))
    )

    def with_max_ends(sorted_spans: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), sorted_spans["end"])
        return let(
            prefix_scan(ends, F.greatest), lambda max_ends: body(sorted_spans, max_ends)
        )

    return let(F.sort_array(keyed)["span"], with_max_ends)


def drop_nested_spans(spans: Column) -> Column:
    """Sort the spans and drop any contained in another. For identical offsets, keep the span that sorts first."""
    return _with_sorted_spans(
        spans,
        lambda sorted_spans, max_ends: F.filter(
            sorted_spans, lambda s, i: s["end"] > max_ends[i]
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""

    def rewrite(sorted_spans: Column, max_ends: Column) -> Column:
        def concat_segments(slice_text: Callable[[Column, Column], Column]) -> Column:
            def build_segment(s: Column, i: Column) -> Column:
                return F.when(
                    s["start"] >= max_ends[i],
                    F.concat(slice_text(max_ends[i], s["start"]), replacement(s)),
                )

            return F.concat_ws(
                "",
                F.transform(sorted_spans, build_segment),
                slice_text(F.element_at(max_ends, -1), F.length(text)),
            )

        return with_slicer(text, concat_segments)

    return F.when(F.size(spans) > 0, _with_sorted_spans(spans, rewrite)).otherwise(text)
