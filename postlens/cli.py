"""Command-line interface with one subcommand per job. All console output is handled here."""

from __future__ import annotations

import argparse
import dataclasses
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.geohash import MAX_LENGTH
from postlens.jobs import archive, maps, sql, training, words
from postlens.models import evaluation
from postlens.operators.profile import PREVIEW_ROWS
from postlens.plans import catalog
from postlens.session import build_session, cached
from postlens.sources import feed
from postlens.sources.corpus import MAX_FILES, read_corpus
from postlens.streaming import ingest, monitors, refresh, scoring

Command = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict]

# (start, read) function pairs for streaming queries that only need a source and an output directory.
STREAM_MONITORS = {
    "window-counts": (monitors.start_window_counts, monitors.read_window_counts),
    "media-rate": (monitors.start_media_rate, monitors.read_media_rate),
    "late-arrivals": (monitors.start_late_arrivals, monitors.read_late_arrivals),
    "density": (monitors.start_density, monitors.read_density),
    "top-words": (monitors.start_window_words, monitors.read_top_words),
    "frequent-words": (monitors.start_frequent_words, monitors.read_frequent_words),
    "sample": (ingest.start_sample, ingest.read_sample),
    "first-deliveries": (ingest.start_first_deliveries, ingest.read_first_deliveries),
}

_COMMANDS: dict[str, tuple[Command, tuple[Argument, ...]]] = {}


def _argument(name: str, description: str, **options) -> Argument:
    return name, {"help": description, **options}


_STATUSES_ARG = _argument("source", "folder in which statuses land as Parquet")
_LINES_ARG = _argument("source", "folder in which feed lines land")
_LINE_FORMAT_ARG = _argument(
    "--format",
    "how the lines are stored",
    choices=["parquet", "text"],
    default="parquet",
)
_ARCHIVE_ARG = _argument("archive", "folder of the window archive")
_CORPUS_ARG = _argument("corpus", "folder of the corpus")
_MODEL_ARG = _argument("model", "folder of the saved model")
_SAVE_MODEL_ARG = _argument("--model", "folder in which to save the model")
_OUTPUT_ARG = _argument("output", "where to write")
_GEOHASH_LENGTH_ARG = _argument(
    "length",
    "characters per geohash",
    type=int,
    choices=range(1, MAX_LENGTH + 1),
    metavar="length",
)
_DRAIN_ARG = _argument(
    "--drain", "stop once everything that has landed is processed", action="store_true"
)
_FILES_PER_BATCH_ARG = _argument(
    "--files-per-batch", "spread a backlog over several batches", type=int
)


def _command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _show(
    title: str, content: DataFrame | str | int, n_rows: int = PREVIEW_ROWS
) -> None:
    if isinstance(content, DataFrame):
        print(f"{title}:")
        content.show(n_rows, truncate=False)
    else:
        print(f"{title}: {content}")


def _show_all(title: str, df: DataFrame) -> None:
    with cached(df):
        _show(title, df, df.count())


def _show_fields(report: object) -> None:
    for field in dataclasses.fields(report):
        _show(field.name, getattr(report, field.name))


def _read_status_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return feed.stream_statuses(spark, args.source, args.files_per_batch)


def _read_line_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    read_stream = (
        feed.stream_text_lines if args.format == "text" else feed.stream_feed_lines
    )
    return read_stream(spark, args.source, args.files_per_batch)


@_command(
    "parse-feed",
    _LINES_ARG,
    _OUTPUT_ARG,
    _LINE_FORMAT_ARG,
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _parse_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse incoming JSON lines into statuses and quarantine all other lines."""
    ingest.start_feed_parser(
        _read_line_stream(spark, args), args.output, drain=args.drain
    ).awaitTermination()


@_command(
    "apply-deletions",
    _LINES_ARG,
    _OUTPUT_ARG,
    _LINE_FORMAT_ARG,
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _apply_deletions(spark: SparkSession, args: Namespace) -> None:
    """Store the feed's statuses and remove those referenced by a delete notice."""
    ingest.start_applying_deletions(
        _read_line_stream(spark, args), args.output, drain=args.drain
    ).awaitTermination()


@_command(
    "ingest",
    _STATUSES_ARG,
    _ARCHIVE_ARG,
    _argument(
        "--by-event-time",
        "file posts by when they were written, not when they arrived",
        action="store_true",
    ),
    _argument("--preview", "print up to 20 rows per window", action="store_true"),
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Archive geotagged statuses, partitioned by five-minute window."""
    preview = (lambda df: _show_all("preview", df)) if args.preview else None
    ingest.start_archive(
        _read_status_stream(spark, args),
        args.archive,
        by_event_time=args.by_event_time,
        preview=preview,
        drain=args.drain,
    ).awaitTermination()


@_command(
    "watch",
    _argument("what", "the table to keep", choices=STREAM_MONITORS),
    _STATUSES_ARG,
    _OUTPUT_ARG,
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _monitor_stream(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a monitoring table from the live stream."""
    start_query, read_result = STREAM_MONITORS[args.what]
    start_query(
        _read_status_stream(spark, args), args.output, drain=args.drain
    ).awaitTermination()
    _show(args.what, read_result(spark, args.output))


@_command(
    "watch-vocabulary",
    _STATUSES_ARG,
    _CORPUS_ARG,
    _OUTPUT_ARG,
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _monitor_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Track the live stream's out-of-vocabulary token rate against the corpus."""
    corpus = read_corpus(spark, args.corpus)
    monitors.start_unknown_tokens(
        _read_status_stream(spark, args), corpus, args.output, drain=args.drain
    ).awaitTermination()
    _show("unknown_tokens", monitors.read_unknown_tokens(spark, args.output))


@_command("summarise", _ARCHIVE_ARG)
def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Count the archived posts and show up to 20 sampled rows."""
    with cached(archive.summarise(spark, args.archive)) as summary:
        _show("n_posts", summary.first().n_posts)
        _show("preview", summary.selectExpr("inline(preview)"))


@_command(
    "consolidate",
    _ARCHIVE_ARG,
    _CORPUS_ARG,
    _argument("--max-files", "files to write", type=int, default=MAX_FILES),
)
def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive into a corpus, overwriting any existing one."""
    _show_fields(archive.consolidate(spark, args.archive, args.corpus, args.max_files))


@_command("merge", _ARCHIVE_ARG, _CORPUS_ARG)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Append archived posts that are missing from the corpus."""
    _show("n_added", archive.merge_missing_posts(spark, args.archive, args.corpus))


@_command("backfill", _STATUSES_ARG, _ARCHIVE_ARG)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay statuses into the archive, overwriting only the affected windows."""
    archive.backfill(spark, args.source, args.archive)


@_command(
    "map",
    _CORPUS_ARG,
    _GEOHASH_LENGTH_ARG,
    _OUTPUT_ARG,
    _argument(
        "--tile-length",
        "write a folder with one file per geohash prefix of this length",
        type=int,
    ),
    _argument(
        "--counter-clockwise",
        "wind the rings as RFC 7946 asks",
        action="store_false",
        dest="clockwise",
    ),
)
def _export_map(spark: SparkSession, args: Namespace) -> None:
    """Export the corpus's density by geohash cell as GeoJSON."""
    if args.tile_length is None:
        cells = maps.export_map(
            spark, args.corpus, args.length, args.output, args.clockwise
        )
    else:
        cells = maps.export_tiles(
            spark,
            args.corpus,
            args.length,
            args.tile_length,
            args.output,
            args.clockwise,
        )
    _show("densest_cells", cells.orderBy("p", ascending=False))


@_command(
    "feed-to-map",
    _LINES_ARG,
    _GEOHASH_LENGTH_ARG,
    _OUTPUT_ARG,
    _LINE_FORMAT_ARG,
    _FILES_PER_BATCH_ARG,
)
def _feed_to_map(spark: SparkSession, args: Namespace) -> None:
    """Archive the available feed lines, compact them into a corpus and export a GeoJSON map."""
    cells = maps.feed_to_map(_read_line_stream(spark, args), args.output, args.length)
    _show("densest_cells", cells.orderBy("p", ascending=False))


@_command("explore", _CORPUS_ARG)
def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile the corpus and list its most frequent words."""
    _show_fields(words.profile_corpus(spark, args.corpus))


@_command(
    "sql",
    _CORPUS_ARG,
    _argument("statement", "Spark SQL over the views 'posts' and 'words'"),
    _argument(
        "--model", "also offer this saved model's answers as the view 'predictions'"
    ),
    _argument(
        "--length",
        "characters of the views' geohash",
        type=int,
        default=sql.DEFAULT_GEOHASH_LENGTH,
    ),
)
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Query the corpus, its cells, its words and a model's predictions in SQL."""
    _show(
        "result",
        sql.run_query(spark, args.corpus, args.statement, args.model, args.length),
    )


def _show_training_report(result: training.Training) -> None:
    _show("class_balance", result.class_balance())
    with cached(result.held_out_predictions()) as predictions:
        _show("held_out_metrics", evaluation.confusion(predictions))
        for title, df in ("right", evaluation.correct(predictions)), (
            "wrong",
            evaluation.incorrect(predictions),
        ):
            _show(f"{df.count()} {title} predictions", df)


@_command(
    "train-tree",
    _CORPUS_ARG,
    _argument("fraction", "share of the corpus to use", type=float),
    _MODEL_ARG,
)
def _train_tree(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a decision tree on word vectors."""
    result = training.train_tree(spark, args.corpus, args.fraction, args.model)
    _show_training_report(result)
    _show("tree", result.model.classifier.toDebugString)


@_command("train-tree-on-shared-vectors", _CORPUS_ARG, _SAVE_MODEL_ARG)
def _train_tree_on_shared_vectors(spark: SparkSession, args: Namespace) -> None:
    """Embed the whole corpus first, then train and evaluate a decision tree."""
    result = training.train_tree_on_shared_vectors(spark, args.corpus, args.model)
    _show_training_report(result)
    _show("tree", result.model.classifier.toDebugString)


@_command("train-logistic", _CORPUS_ARG, _SAVE_MODEL_ARG)
def _train_logistic(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate a logistic regression on hashed token counts."""
    _show_training_report(training.train_logistic(spark, args.corpus, args.model))


@_command("score-archive", _MODEL_ARG, _ARCHIVE_ARG, _OUTPUT_ARG)
def _score_archive(spark: SparkSession, args: Namespace) -> None:
    """Write every archived post with a saved model's prediction to a new folder."""
    training.score_archive(spark, args.model, args.archive).write.parquet(args.output)


@_command(
    "classify-live",
    _MODEL_ARG,
    _STATUSES_ARG,
    _OUTPUT_ARG,
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _classify_live(spark: SparkSession, args: Namespace) -> None:
    """Report a saved model's per-window accuracy on a sample of the live stream."""
    scoring.start_live_accuracy(
        _read_status_stream(spark, args),
        args.model,
        args.output,
        report=lambda window_metrics: _show_all("accuracy", window_metrics),
        drain=args.drain,
    ).awaitTermination()


@_command(
    "score-live",
    _MODEL_ARG,
    _STATUSES_ARG,
    _OUTPUT_ARG,
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _score_live(spark: SparkSession, args: Namespace) -> None:
    """Store a saved model's prediction for every live status."""
    scoring.start_predictions(
        _read_status_stream(spark, args), args.model, args.output, drain=args.drain
    ).awaitTermination()


@_command(
    "score-and-retrain",
    _STATUSES_ARG,
    _CORPUS_ARG,
    _OUTPUT_ARG,
    _argument(
        "--every",
        "batches between retrainings",
        type=int,
        default=refresh.RETRAIN_INTERVAL_BATCHES,
    ),
    _DRAIN_ARG,
    _FILES_PER_BATCH_ARG,
)
def _score_and_retrain(spark: SparkSession, args: Namespace) -> None:
    """Score the live stream with a model that is periodically retrained on it and hot-swapped."""
    refresh.start_refreshing_classifier(
        _read_status_stream(spark, args),
        read_corpus(spark, args.corpus),
        args.output,
        retrain_every=args.every,
        drain=args.drain,
    ).awaitTermination()
    _show("accuracy_by_version", refresh.accuracy_by_version(spark, args.output))


@_command(
    "query",
    _argument(
        "name", "one of: %(choices)s", choices=catalog.get_queries(), metavar="name"
    ),
    _argument(
        "data", "folder with the tables posts, archived_posts, statuses and feed_lines"
    ),
    _argument("--output", "new folder for the whole result as Parquet"),
)
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data folder."""
    result = catalog.get_queries()[args.name](spark, args.data)
    if args.output is None:
        _show(args.name, result)
    else:
        result.write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        "postlens", description="Ingest, map, count and classify short posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    args = parser.parse_args(argv)
    args.run(build_session(f"postlens {args.command}"), args)
