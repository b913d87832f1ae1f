"""Maintenance jobs for the window-partitioned archive and the corpus derived from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import archive_audit, profile, records
from postlens.session import freeze
from postlens.sources.archive import read_archive, overwrite_windows
from postlens.sources.corpus import (
    MAX_FILES,
    append_to_corpus,
    read_corpus,
    overwrite_corpus,
)
from postlens.sources.feed import read_statuses
from postlens.sources.files import FileSystemClient


@dataclass(frozen=True)
class ConsolidationResult:
    """Row count and schema of a newly written corpus."""

    n_posts: int
    schema: str


def summarise(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return one row with the archived post count and up to 20 full records from a 10% sample."""
    return profile.summarise(read_archive(spark, archive_path))


def consolidate(
    spark: SparkSession,
    archive_path: str,
    corpus_path: str,
    max_files: int | None = MAX_FILES,
) -> ConsolidationResult:
    """Compact all window partitions into a corpus of at most ``max_files`` files, overwriting any existing corpus."""
    FileSystemClient(spark).require_apart(archive_path, corpus_path)
    overwrite_corpus(read_archive(spark, archive_path), corpus_path, max_files)
    corpus = read_corpus(spark, corpus_path)
    return ConsolidationResult(corpus.count(), corpus.schema.treeString())


def merge_missing_posts(
    spark: SparkSession, archive_path: str, corpus_path: str
) -> int:
    """Append archived posts that are missing from the corpus and return the number added.

    The merge is idempotent: missing posts are computed against the current corpus, so rerunning after an
    interrupted or completed run adds no duplicates.
    """
    FileSystemClient(spark).require_apart(archive_path, corpus_path)
    missing_posts = archive_audit.find_missing_posts(
        read_archive(spark, archive_path), read_corpus(spark, corpus_path)
    )
    posts_to_append = freeze(missing_posts)
    if n_added := posts_to_append.count():
        append_to_corpus(posts_to_append, corpus_path)
    return n_added


def backfill(spark: SparkSession, statuses_path: str, archive_path: str) -> None:
    """Replay landed statuses into the archive, overwriting only the affected window partitions."""
    overwrite_windows(
        records.to_archive_rows(read_statuses(spark, statuses_path)), archive_path
    )
