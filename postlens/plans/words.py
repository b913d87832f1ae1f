"""Word counts, vocabulary statistics, and term usage by time and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import sql as sql_job
from postlens.jobs import words as jobs
from postlens.operators import dialects, terms, vocabulary
from postlens.plans import sql_parts as sql
from postlens.sources import tables

_DATED_TERMS = f"""(
    SELECT user_id, {sql.POST_DAY} AS post_day, unnest({sql.TERMS}) AS term FROM posts WHERE ts IS NOT NULL)"""

_CELL_TERMS = f"""(
    SELECT geohash, term, count(*) AS c
    FROM (SELECT geohash, unnest(list_distinct({sql.TERMS})) AS term FROM {sql.geohash_subquery(3)}) GROUP BY ALL)"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the corpus, without normalisation."""
    return vocabulary.word_counts(tables.posts(spark, data_dir))


WORD_COUNTS_SQL = f"SELECT word, count(*) AS c FROM (SELECT unnest({sql.WORDS}) AS word FROM posts) GROUP BY word"


def explore_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words from the corpus profile."""
    return jobs.profile_corpus(spark, tables.path(data_dir, "posts")).top_words


EXPLORE_WORDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY c DESC, word))::INTEGER AS rank, word, c
    FROM ({WORD_COUNTS_SQL}) QUALIFY rank <= 20"""


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency by querying the ``words`` view in Spark SQL."""
    statement = "SELECT c, count(*) AS n_words FROM (SELECT sum(cnt) AS c FROM words GROUP BY word) GROUP BY c"
    return sql_job.run_query(spark, tables.path(data_dir, "posts"), statement)


WORD_FREQUENCY_SPECTRUM_SQL = (
    f"SELECT c, count(*) AS n_words FROM ({WORD_COUNTS_SQL}) GROUP BY c"
)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tokens by frequency and compute their cumulative coverage of the corpus."""
    return vocabulary.coverage(tables.posts(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
    WITH numbered AS (SELECT row_number() OVER () AS post, text FROM posts)
    SELECT token, c, n_posts, row_number() OVER by_count AS rank, sum(c) OVER by_count / sum(c) OVER () AS coverage
    FROM (SELECT token, count(*) AS c, count(DISTINCT post) AS n_posts
          FROM (SELECT post, unnest({sql.TOKENS}) AS token FROM numbered) GROUP BY token)
    WINDOW by_count AS (ORDER BY c DESC, token)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of new terms and the cumulative vocabulary size per day."""
    return vocabulary.growth(tables.posts(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
    SELECT *, (sum(n_new) OVER (ORDER BY post_day))::BIGINT AS vocabulary_size
    FROM (SELECT post_day, count(*) AS n_occurrences, count(DISTINCT term) AS n_terms,
                 count(DISTINCT term) FILTER (post_day = first_day) AS n_new
          FROM (SELECT *, min(post_day) OVER (PARTITION BY term) AS first_day FROM {_DATED_TERMS})
          GROUP BY post_day)"""


def cell_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms per length-3 geohash cell."""
    return dialects.distinctive_terms(tables.posts(spark, data_dir), 3)


CELL_DISTINCTIVE_TERMS_SQL = f"""
    SELECT geohash,
           (row_number() OVER (PARTITION BY geohash ORDER BY concentration DESC, c DESC, term))::INTEGER AS rank,
           term, c, concentration
    FROM (SELECT *, c / sum(c) OVER (PARTITION BY term) AS concentration FROM {_CELL_TERMS})
    WHERE c >= 3 QUALIFY rank <= 10"""


def term_geographic_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each common term's geographic spread across length-3 geohash cells."""
    return dialects.geographic_spread(tables.posts(spark, data_dir), 3)


TERM_GEOGRAPHIC_SPREAD_SQL = f"""
    SELECT term, sum(c)::BIGINT AS n_posts, count(*) AS n_cells, first(geohash ORDER BY c DESC, geohash) AS top_cell,
           max(c) / n_posts AS top_share, n_posts * n_posts / sum(c * c) AS effective_cells
    FROM {_CELL_TERMS} GROUP BY term HAVING n_posts >= 10"""


def hashtag_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post density per hashtag and length-3 geohash cell."""
    return dialects.hashtag_density(tables.posts(spark, data_dir), 3)


HASHTAG_DENSITY_SQL = rf"""
    WITH numbered AS (
        SELECT row_number() OVER () AS post, geohash, count(*) OVER (PARTITION BY geohash) AS cell_posts, text
        FROM {sql.geohash_subquery(3)})
    SELECT hashtag, geohash, count(DISTINCT post) AS c, c / cell_posts AS cell_share,
           c / max(c) OVER (PARTITION BY hashtag) AS p_scaled
    FROM (SELECT *, regexp_extract(unnest({sql.TERMS}), '^#[\pL\pM\pN_]+') AS hashtag FROM numbered)
    WHERE hashtag <> '' GROUP BY hashtag, geohash, cell_posts"""


def region_language_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity of term frequencies between length-2 geohash cells."""
    return dialects.language_similarity(tables.posts(spark, data_dir), 2)


REGION_LANGUAGE_SIMILARITY_SQL = f"""
    WITH profiles AS (
        SELECT geohash, term, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY geohash)) AS weight
        FROM (SELECT geohash, unnest({sql.TERMS}) AS term FROM {sql.geohash_subquery(2)}) GROUP BY geohash, term)
    SELECT a.geohash AS cell_a, b.geohash AS cell_b, count(*) AS n_shared, least(sum(a.weight * b.weight), 1) AS cosine
    FROM profiles a JOIN profiles b ON a.term = b.term AND a.geohash < b.geohash GROUP BY ALL"""


def script_use_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the writing systems used in each length-2 geohash cell, as a simple proxy for language."""
    return dialects.script_use(tables.posts(spark, data_dir), 2)


def term_media_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each common term's media rate and its lift over the corpus-wide rate."""
    return terms.media_association(tables.posts(spark, data_dir))


TERM_MEDIA_ASSOCIATION_SQL = f"""
    SELECT term, count(*) AS n_posts, count(*) FILTER (has_media) AS n_media, n_media / n_posts AS media_rate,
           media_rate / (SELECT nullif(avg(has_media::INTEGER), 0) FROM posts) AS lift
    FROM (SELECT has_media, unnest(list_distinct({sql.TERMS})) AS term FROM posts)
    GROUP BY term HAVING n_posts >= 10"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 terms by day-over-day growth in distinct authors."""
    return terms.find_trending_terms(tables.posts(spark, data_dir))


TRENDING_TERMS_SQL = f"""
    WITH used AS (SELECT post_day, term, count(DISTINCT user_id) AS n_users FROM {_DATED_TERMS} GROUP BY ALL),
    compared AS (
        SELECT u.*, coalesce(earlier.n_users, 0) AS n_users_before, (u.n_users + 1) / (n_users_before + 1) AS growth
        FROM used u LEFT JOIN used earlier ON earlier.term = u.term AND earlier.post_day = u.post_day - 1)
    SELECT post_day,
           (row_number() OVER (PARTITION BY post_day ORDER BY growth DESC, n_users DESC, term))::INTEGER AS rank,
           term, n_users, n_users_before, growth
    FROM compared WHERE n_users >= 3 AND growth > 1 QUALIFY rank <= 20"""


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that occur at least five times, with their lift over chance."""
    return terms.collocations(tables.posts(spark, data_dir))


TERM_COLLOCATIONS_SQL = f"""
    WITH pairs AS (
        SELECT unnest(terms[:-2]) AS first_term, unnest(terms[2:]) AS second_term
        FROM (SELECT {sql.TERMS} AS terms FROM posts) WHERE len(terms) > 1)
    SELECT *, c * sum(c) OVER ()
              / (sum(c) OVER (PARTITION BY first_term) * sum(c) OVER (PARTITION BY second_term)) AS lift
    FROM (SELECT first_term, second_term, count(*) AS c FROM pairs GROUP BY ALL) QUALIFY c >= 5"""
