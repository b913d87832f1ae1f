"""Jobs that export density maps as GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs.archive import consolidate
from postlens.operators import density
from postlens.session import freeze
from postlens.sources import maps
from postlens.sources.corpus import read_corpus
from postlens.sources.files import FileSystemClient
from postlens.streaming import ingest

# Paths that feed_to_map writes under its output directory, alongside the archive and the quarantine.
CORPUS, MAP = "corpus", "density.geojson"


def _count_cells(
    spark: SparkSession, corpus_path: str, length: int, output_path: str
) -> DataFrame:
    FileSystemClient(spark).require_apart(corpus_path, output_path)
    return density.with_shares(
        freeze(density.cell_counts(read_corpus(spark, corpus_path), length))
    )


def export_map(
    spark: SparkSession,
    corpus_path: str,
    length: int,
    output_path: str,
    clockwise: bool = True,
) -> DataFrame:
    """Write the corpus's density as one GeoJSON file, densest cell first, and return the cells with their shares."""
    cells = _count_cells(spark, corpus_path, length, output_path)
    maps.write_map(cells, output_path, length, clockwise)
    return cells


def export_tiles(
    spark: SparkSession,
    corpus_path: str,
    length: int,
    tile_length: int,
    output_path: str,
    clockwise: bool = True,
) -> DataFrame:
    """Write the corpus's density as one GeoJSON file per geohash prefix, and return the cells with their shares."""
    cells = _count_cells(spark, corpus_path, length, output_path)
    maps.write_tiles(cells, output_path, length, tile_length, clockwise)
    return cells


def feed_to_map(lines: DataFrame, output_path: str, length: int) -> DataFrame:
    """Archive all available feed lines, compact them into a corpus and export its map, all under ``output_path``.

    The pipeline is safe to rerun: the stream resumes from its checkpoint and later steps overwrite their
    outputs. Returns the map's cells with their shares.
    """
    spark = lines.sparkSession
    archive_path = f"{output_path}/{ingest.ARCHIVE}"
    corpus_path = f"{output_path}/{CORPUS}"
    FileSystemClient(spark).make_folder(archive_path)
    ingest.start_feed_archive(lines, output_path, drain=True).awaitTermination()
    consolidate(spark, archive_path, corpus_path, max_files=None)
    return export_map(spark, corpus_path, length, f"{output_path}/{MAP}")
