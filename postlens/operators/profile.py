"""Data profiling for posts: row counts, summary statistics, class balance, data quality and volume over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from postlens.functions import clock
from postlens.functions.geohash import is_valid_point
from postlens.functions.text import is_blank
from postlens.operators import records
from postlens.operators.ordering import top_k
from postlens.operators.sampling import sample_rows
from postlens.operators.totals import global_aggregate
from postlens.session import create_small_dataframe

PREVIEW_ROWS = 20


def summarise(
    posts: DataFrame, fraction: float = 0.1, n_shown: int = PREVIEW_ROWS
) -> DataFrame:
    """Return one row with the exact ``n_posts`` and a ``preview`` of up to ``n_shown`` sampled posts (unseeded)."""
    sample = sample_rows(
        posts.select("id", "user_id", "text", "location.*", "has_media"), fraction
    )
    # take() stops after the first few files, whereas a limit inside the query plan would read from all of them.
    preview_rows = create_small_dataframe(
        posts.sparkSession, sample.take(n_shown), sample.schema.toDDL()
    )
    preview = preview_rows.coalesce(1).agg(
        F.collect_list(F.struct("*")).alias("preview")
    )
    return preview.select(
        global_aggregate(posts, F.count("*")).alias("n_posts"), "preview"
    )


def _column_statistics(df: DataFrame, name: str) -> Column:
    value = stddev_input = F.col(name)
    if isinstance(df.schema[name].dataType, IntegralType):
        # Ids overflow a 64-bit sum and lose precision as doubles, so sum them as decimals and compute the
        # standard deviation from exact offsets relative to one of the values.
        value = value.cast("decimal(28, 0)")
        stddev_input = (value - df.select(name).dropna().limit(1).scalar()).cast(
            "double"
        )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(name).alias("n"),
        F.try_divide(F.sum(value).cast("double"), F.count(name)).alias("mean"),
        F.stddev_samp(stddev_input).alias("stddev"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max for ``columns`` (default: all numeric columns)."""
    names = columns or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.agg(
        F.array(*(_column_statistics(df, name) for name in names)).alias("all")
    ).select(F.inline("all"))


def class_balance(posts: DataFrame) -> DataFrame:
    """Count rows per ``has_media`` value. ``indexed_label`` is 0 for the majority class, or for label 0 on a tie."""
    counts = records.with_label(posts.groupBy("has_media").agg(F.count("*").alias("n")))
    return top_k(counts, [F.desc("n"), "label"], 2).select(
        "has_media",
        "n",
        (F.col("n") / global_aggregate(counts, F.sum("n"))).alias("share"),
        "label",
        (F.col("rank") - 1.0).alias("indexed_label"),
    )


def data_quality_report(posts: DataFrame) -> DataFrame:
    """Return the count and share of rows with each data quality issue that would break or bias downstream jobs."""
    has_location = F.col("location").isNotNull()
    checks = {
        "null_text": F.count_if(F.col("text").isNull()),
        "blank_text": F.count_if(is_blank("text")),
        "null_location": F.count_if(~has_location),
        "bad_point": F.count_if(has_location) - F.count_if(is_valid_point("location")),
        "null_ts": F.count_if(F.col("ts").isNull()),
        # Count distinct ids in a separate pass to keep the other counters out of that shuffle.
        "repeated_id": F.count("*") - global_aggregate(posts, F.count_distinct("id")),
    }
    counts = posts.agg(
        F.count("*").alias("n_rows"),
        *(expr.alias(name) for name, expr in checks.items()),
    )
    return counts.unpivot("n_rows", list(checks), "fault", "n").select(
        "fault", "n", F.try_divide("n", "n_rows").alias("share")
    )


def hourly_profile(posts: DataFrame) -> DataFrame:
    """Return the post count, distinct author count and share of media posts per UTC hour."""
    return (
        posts.filter(F.col("ts").isNotNull())
        .groupBy(clock.utc_hour("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if("has_media").alias("n_media"),
        )
        .withColumn("media_rate", F.col("n_media") / F.col("n_posts"))
    )
