"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only native Spark expressions.

Each benchmark item is split into sliding word windows, each represented by its shingles and their offsets. A document
span that contains ``needed`` of a window's ``m`` shingles must contain at least one of any ``m - needed + 1`` of them
(Chaudhuri et al., 2006). Only that many are joined, choosing the rarest in the corpus, so a common phrase that a third
of all documents share with an item produces no candidates. Candidates within bounds are verified word by word.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.arrays import let, index_range
from postlens.llm.documents import join_results, key, text, exclude_by_key
from postlens.operators.lookups import lookup, apply_bloom_filter
from postlens.session import freeze

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Matches a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java uses
# a lookup table for single characters, but would test ranges one by one against every input character.
WORD = "[^" + "".join(rf"\x{ord(separator):02X}" for separator in _SEPARATORS) + "]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document as contaminated."""

    window_words: int = 13
    # Fraction of a window's shingles that a span of equal length must match at the same offsets. 1 means exact match.
    containment: float = 1.0
    # At least 1 in N of the document's words must be matched.
    one_word_in: int = 20
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.containment <= 1
            or min(self.window_words, self.shingle_words, self.one_word_in) < 1
        ):
            raise ValueError(
                f"containment lies in (0, 1] and the numbers of words are positive, unlike in {self}"
            )

    def needed(self, n_shingles: Column) -> Column:
        return F.ceil(F.round(n_shingles * self.containment, 9))

    def is_broken(self) -> Column:
        return (F.col("n_hit") > 0) & (
            F.col("n_hit") * self.one_word_in >= F.col("n_words")
        )


def _tokenize() -> Column:
    """Split the text into ``WORD`` tokens. One pass lowercases A-Z and replaces separators, avoiding a regex."""
    normalized = F.translate(
        text(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "").alias("words")


def _n_shingles(words_col: str) -> Column:
    return F.size(words_col) - F.col("width") + 1


def _slice_words(words_col: str, start: Column) -> Column:
    return F.slice(words_col, start + 1, "width")


def _shingle(words_col: str, start: Column) -> Column:
    return F.concat_ws(" ", _slice_words(words_col, start))


def _build_window_shingles(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``(item_id, window, width, offset, shingle)``. A window shorter than a shingle yields one shingle."""
    items = benchmark.select("item_id", _tokenize()).filter(F.size("words") > 0)
    n_windows = F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    windows = items.withColumn("first", F.explode(index_range(n_windows))).select(
        "item_id",
        F.slice("words", F.col("first") + 1, config.window_words).alias("window"),
    )
    return (
        windows.distinct()
        .withColumn("width", F.least(F.size("window"), F.lit(config.shingle_words)))
        .withColumn("offset", F.explode(index_range(_n_shingles("window"))))
        .withColumn("shingle", _shingle("window", F.col("offset")))
    )


def _find_shingle_matches(
    documents: DataFrame, shingles: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Find every occurrence of a benchmark shingle, along with the surrounding words a window could cover."""
    widths = shingles.agg(F.collect_set("width")).first()[0]
    document_ngrams = (
        documents.select(key(), _tokenize())
        .withColumn("width", F.explode(F.lit(sorted(widths)).cast("array<int>")))
        .withColumn("position", F.explode(index_range(_n_shingles("words"))))
        .withColumn("run", _slice_words("words", F.col("position")))
    )
    # The Bloom filter hashes word arrays directly, so only the few n-grams that pass are concatenated into strings.
    benchmark_ngrams = shingles.select(
        _slice_words("window", F.col("offset")).alias("run")
    )
    n_preceding = F.least(F.col("position"), config.window_words - F.col("width"))
    return apply_bloom_filter(document_ngrams, benchmark_ngrams, "run").select(
        "key",
        _shingle("words", F.col("position")).alias("shingle"),
        "position",
        F.size("words").alias("n_words"),
        n_preceding.alias("before"),
        F.concat_ws(
            " ",
            F.slice(
                "words",
                F.col("position") - n_preceding + 1,
                n_preceding + config.window_words,
            ),
        ).alias("around"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, shingle_matches: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Select each window's rarest shingles, just enough that any match of the window must contain one."""
    with_counts = shingles.join(
        shingle_matches.groupBy("shingle").count(), "shingle", "left"
    )
    by_frequency = Window.partitionBy("item_id", "window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    prefix_length = _n_shingles("window") - config.needed(_n_shingles("window")) + 1
    ranked = with_counts.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter(
        (F.col("rank") <= prefix_length) & F.col("count").isNotNull()
    ).drop("rank", "count")


def find_window_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return at least one ``(key, n_words, item_id, start, end)`` row per window match. Offsets are in words."""
    shingles = freeze(_build_window_shingles(benchmark, config))
    shingle_matches = freeze(_find_shingle_matches(documents, shingles, config))
    prefixes = freeze(_select_prefix_shingles(shingles, shingle_matches, config))
    candidates = lookup(
        apply_bloom_filter(shingle_matches, prefixes, "shingle"),
        prefixes,
        "shingle",
        salt="key",
    )

    window_size = F.size("window")
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= window_size
    in_bounds = start.between(0, F.col("n_words") - window_size)
    start_in_context = F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1

    def matches_window(span_words: Column) -> Column:
        def matches_at_offset(offset: Column) -> Column:
            return F.slice(span_words, offset + 1, "width") == F.slice(
                "window", offset + 1, "width"
            )

        n_matching = F.size(
            F.filter(index_range(_n_shingles("window")), matches_at_offset)
        )
        return (span_words == F.col("window")) | (
            n_matching >= config.needed(_n_shingles("window"))
        )

    is_match = let(
        F.slice(F.split("around", " "), start_in_context, window_size), matches_window
    )
    verified = candidates.filter(long_enough & in_bounds).filter(is_match)
    return verified.select(
        "key",
        "n_words",
        "item_id",
        start.alias("start"),
        (start + window_size).alias("end"),
    )


def _aggregate_overlaps(matches: DataFrame) -> DataFrame:
    """Return one row per matched document with its item ids, matched word count and contiguous matched passages."""
    per_document = matches.groupBy("key", "n_words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.collect_set(F.struct("start", "end")).alias("windows"),
    )
    covered_positions = F.flatten(
        F.transform(
            "windows", lambda window: F.sequence(window["start"], window["end"] - 1)
        )
    )
    hit_positions = F.col("hit")
    run_starts = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    passages = F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return per_document.withColumn(
        "hit", F.sort_array(F.array_distinct(covered_positions))
    ).select(
        "key",
        "n_words",
        F.size(hit_positions).cast("bigint").alias("n_hit"),
        "item_ids",
        passages.alias("passages"),
    )


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``passages`` (ranges of matched words) and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Only A-Z are lowercased. An item shorter than a window
    yields one window, and an item with no words yields none. Items with a null id still match but are omitted from
    ``item_ids``; duplicate items count once.

    Null and empty documents have no words and are never flagged, and an empty benchmark flags nothing. Texts are never
    truncated, duplicate rows get identical results, and existing columns with the output names are overwritten.
    """
    joined = join_results(
        documents.withColumn(
            "n_words", F.regexp_count(text(), F.lit(WORD)).cast("bigint")
        ),
        _aggregate_overlaps(find_window_matches(documents, benchmark, config)).drop(
            "n_words"
        ),
    )
    defaults = {"n_hit": F.lit(0), "item_ids": F.array(), "passages": F.array()}
    filled = joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    return filled.withColumn("contaminated", config.is_broken())


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the columns unchanged."""
    return exclude_by_key(
        documents,
        _aggregate_overlaps(find_window_matches(documents, benchmark, config)).filter(
            config.is_broken()
        ),
    )
