"""Author activity, location and mobility metrics.

A single bot account can produce a large share of all posts. To avoid skew, an author's rows are never collected into
one partition: they are pre-aggregated per cell, or processed in equal-sized range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import clock
from postlens.operators.density import cell_counts, assign_cells
from postlens.operators.ordering import consecutive_pairs
from postlens.operators.totals import most_frequent, global_aggregate
from postlens.session import freeze


def activity_profile(posts: DataFrame) -> DataFrame:
    """Return one row per author with exact counts of posts, distinct ids and texts, and active hours."""
    return posts.groupBy("user_id").agg(
        F.count("*").alias("n_posts"),
        (100 * F.count("*") / global_aggregate(posts, F.count("*"))).alias("p"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("text").alias("n_texts"),
        F.count_if("has_media").alias("n_media"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(clock.utc_hour("ts")).alias("n_hours"),
    )


def cell_media_and_users(posts: DataFrame, precision: int) -> DataFrame:
    """Return each geohash cell's share of media posts, number of authors and most active author."""
    per_author = (
        assign_cells(posts, precision)
        .groupBy("geohash", "user_id")
        .agg(F.count("*").alias("n"), F.count_if("has_media").alias("media"))
    )
    return per_author.groupBy("geohash").agg(
        F.sum("n").alias("c"),
        F.sum("media").alias("n_media"),
        (F.sum("media") / F.sum("n")).alias("media_rate"),
        F.count("*").alias("n_users"),
        most_frequent("user_id", "n").alias("top_user_id"),
        (F.max("n") / F.sum("n")).alias("top_user_share"),
    )


def home_cell_density(posts: DataFrame, precision: int) -> DataFrame:
    """Count residents, visitors and their posts per cell. An author's home cell is the one they post from most."""
    visits = cell_counts(posts, precision, "user_id")
    home_cells = visits.groupBy("user_id").agg(
        most_frequent("geohash", "c").alias("geohash"), F.max("c").alias("c")
    )

    # Count every author as a visitor first. Each home row then offsets that visit and counts the author as a resident.
    entries = visits.withColumn("home", F.lit(False)).unionByName(
        home_cells.withColumn("home", F.lit(True))
    )
    sign = F.when(F.col("home"), -1).otherwise(1)
    cell_stats = freeze(
        entries.groupBy("geohash").agg(
            F.count_if("home").alias("n_residents"),
            F.sum(sign).alias("n_visitors"),
            F.sum(F.when(F.col("home"), F.col("c")).otherwise(0)).alias(
                "resident_posts"
            ),
            F.sum(sign * F.col("c")).alias("visitor_posts"),
        )
    )
    percent = (
        100 * F.col("n_residents") / global_aggregate(cell_stats, F.sum("n_residents"))
    ).alias("p_residents")
    return cell_stats.select(
        "geohash",
        "n_residents",
        percent,
        "n_visitors",
        "resident_posts",
        "visitor_posts",
    )


def cell_flows(posts: DataFrame, precision: int) -> DataFrame:
    """Count moves and distinct authors per origin-destination cell pair, based on each author's consecutive posts."""
    locations = assign_cells(posts.filter(F.col("ts").isNotNull()), precision).select(
        "user_id", "ts", "id", "geohash"
    )
    is_move = F.expr(
        "previous.user_id = current.user_id AND previous.geohash != current.geohash"
    )
    return (
        consecutive_pairs(locations.distinct(), is_move)
        .groupBy(
            F.col("previous.geohash").alias("from_cell"),
            F.col("current.geohash").alias("to_cell"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("current.user_id").alias("n_users"),
        )
    )
