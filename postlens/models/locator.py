"""Text-based geolocation of posts with a decision list (Yarowsky, 1994).

Each term maps to the cell where it is most frequent, and a post is assigned the cell of its highest-confidence term.
Summing over all terms, as naive Bayes does, overcounts the author's language and outweighs a single local term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators.density import cell_counts, assign_cells
from postlens.operators.lookups import lookup
from postlens.operators.totals import most_frequent
from postlens.session import freeze


@dataclass(frozen=True)
class LocationModel:
    """A decision list that predicts a geohash cell from text.

    ``rules`` has a ``(term, cell, sureness)`` row for every known term, where ``sureness`` is the rule's confidence.
    ``busiest`` is the cell with the most posts, or None if there were no training posts.
    """

    rules: DataFrame
    busiest: str | None

    def locate(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_known`` (the number of known term occurrences) and ``predicted_cell``.

        Posts with no term of positive confidence fall back to the ``busiest`` cell. Ties go to the lowest geohash.
        """
        text_hash = F.md5(F.coalesce("text", F.lit(""))).alias("_wording")
        distinct_texts = freeze(
            df.select(text_hash, "text").filter(F.col("text").isNotNull()).distinct()
        )
        occurrences = distinct_texts.select(
            "_wording", F.explode(text.terms()).alias("term")
        )
        best_cell = F.min(
            F.when(F.col("sureness") > 0, F.struct(-F.col("sureness"), "cell"))
        )["cell"]
        predictions = (
            lookup(occurrences, self.rules, "term", salt="_wording")
            .groupBy("_wording")
            .agg(
                F.count("*").cast("int").alias("n_known"),
                best_cell.alias("predicted_cell"),
            )
        )
        keep_cols = df.drop("text").columns
        salted = df.select(
            *keep_cols, text_hash, F.xxhash64(F.lit(0), *keep_cols).alias("_salt")
        )
        return lookup(salted, predictions, "_wording", salt="_salt", how="left").select(
            *keep_cols,
            F.zeroifnull("n_known").alias("n_known"),
            F.coalesce("predicted_cell", F.lit(self.busiest)).alias("predicted_cell"),
        )


def fit_location_model(posts: DataFrame, geohash_length: int) -> LocationModel:
    """Fit the model on posts with valid coordinates. The vocabulary stays in a distributed DataFrame."""
    occurrences = assign_cells(posts.select("location", "text"), geohash_length).select(
        "geohash", F.explode(text.distinct_terms()).alias("term")
    )
    # Discount one occurrence as noise, so a term seen only once has zero confidence.
    confidence = (F.max("count") - 1) / (F.sum("count") + 1)
    term_counts = occurrences.groupBy("term", "geohash").count()
    rules = term_counts.groupBy("term").agg(
        most_frequent("geohash", "count").alias("cell"), confidence.alias("sureness")
    )
    return LocationModel(
        freeze(rules),
        cell_counts(posts, geohash_length)
        .agg(most_frequent("geohash", "c"))
        .first()[0],
    )
