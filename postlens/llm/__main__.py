"""Command-line entry point: ``python -m postlens.llm REPORT DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from postlens.llm.queries import REPORTS
from postlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report on a corpus folder and write the full result."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser("postlens.llm", description=main.__doc__)
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of: %(choices)s"
    )
    parser.add_argument(
        "data",
        help="folder with the tables documents, benchmark, labels and embeddings",
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    reports[args.report](
        build_session(f"postlens {args.report}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
