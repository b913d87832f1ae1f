"""Run with ``python -m postlens``, or pass this file to ``spark-submit``."""

from postlens.cli import main

main()
