"""Mix sources to target weights with systematic sampling (Madow, 1949), using only native Spark expressions.

Within each source, expected copy counts are accumulated in a running sum that starts at a random offset. A document is
sampled once for every integer boundary its interval crosses, so it gets its expected count rounded up or down.
Documents are sorted by size, which keeps each source within one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.arrays import index_range
from postlens.llm.documents import join_results, key, unique_column_name, text
from postlens.operators.ordering import with_range_slice, with_rank
from postlens.operators.sampling import SEED
from postlens.session import freeze

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3

# Expected copy counts are fixed-point multiples of 2^-24, so sums are exact regardless of summation order.
_FRACTION_BITS = 24


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("origin")


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    ranked = with_rank(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``, redistributing the shortfall of capped sources by weight until every target can be met."""
    capacity = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, capacity.cast("double")),
            )
        words_per_weight = next_estimate


def _sample_copy_counts(
    documents: DataFrame, weights: DataFrame, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    """Return ``(key, size, source_size, target, copies)`` for every distinct document, without shuffling any text."""
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            f"the budget cannot be {budget} with at most {max_repeats} repeats"
        )
    n_words = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("bigint")
    by_document = documents.select(
        key("source"), _source_join_key(), n_words.alias("size")
    ).groupBy("key", "origin", "size")
    sort_keys = ["origin", "words", F.xxhash64(F.lit(seed), "key"), "key"]
    # A large source spans many range slices, and only the slice subtotals are combined in a single task.
    partitioned = freeze(
        with_range_slice(by_document.agg(F.sum("size").alias("words")), sort_keys)
    )
    slice_totals = partitioned.groupBy("origin", "_slice").agg(
        F.sum("words").alias("words"), F.count_if(F.col("size") > 0).alias("n_drawn")
    )

    valid_weight = F.when(
        (F.col("weight") > 0) & (F.col("weight") < float("inf")),
        F.col("weight").cast("double"),
    )
    source_sizes = slice_totals.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    sources = source_sizes.join(
        weights.groupBy(_source_join_key()).agg(F.max(valid_weight).alias("weight")),
        "origin",
        "left",
    )
    targets = _with_targets(
        freeze(sources.fillna({"weight": 0.0})), budget, max_repeats
    )

    rate = F.round(F.try_divide("target", "source_size") * 2**_FRACTION_BITS).cast(
        "bigint"
    )
    offset = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"offset:{seed}"), "origin"), 64 - _FRACTION_BITS
    )
    n_preceding = F.sum("n_drawn").over(
        Window.partitionBy("origin").orderBy("_slice")
    ) - F.col("n_drawn")
    slice_starts = slice_totals.join(targets, "origin").select(
        "origin",
        "_slice",
        "source_size",
        "target",
        rate.alias("rate"),
        (offset + n_preceding * rate).alias("start"),
    )

    expected_copies = F.when(F.col("size") > 0, F.col("rate"))
    running_window = (
        Window.partitionBy("origin", "_slice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = partitioned.join(slice_starts, ["origin", "_slice"]).withColumn(
        "end", F.col("start") + F.sum(expected_copies).over(running_window)
    )
    n_copies = F.shiftright("end", _FRACTION_BITS) - F.shiftright(
        F.col("end") - expected_copies, _FRACTION_BITS
    )
    return cumulative.select(
        "key",
        "size",
        "source_size",
        "target",
        F.coalesce(n_copies, F.lit(0)).alias("copies"),
    )


def with_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    ``weights`` must have ``source`` and ``weight`` columns. A total of ``budget`` times the corpus word count is split
    across sources by weight, with each source capped at ``max_repeats`` times its size. A null source is treated like
    any other. Sources without a positive, finite weight are not sampled; if a source has several, the largest is used.

    Null and empty texts have no words and are never sampled, and texts are never truncated. Duplicate rows all count
    and get the same ``copies``. Ties in size are broken by a seeded hash, so the result is independent of file layout
    and partitioning. Existing columns with the output names are overwritten.
    """
    return join_results(
        documents,
        _sample_copy_counts(documents, weights, budget, max_repeats, seed),
        "source",
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated per ``with_copy_counts`` and the columns unchanged."""
    copies_col = unique_column_name(documents, "copies")
    counts = _sample_copy_counts(documents, weights, budget, max_repeats, seed).select(
        "key", F.col("copies").alias(copies_col)
    )
    return (
        join_results(documents, counts, "source")
        .withColumn(copies_col, F.explode(index_range(F.col(copies_col))))
        .drop(copies_col)
    )
