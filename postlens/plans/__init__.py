"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``posts``, ``archived_posts``, ``statuses`` and ``feed_lines``.
Queries that write output use a new work directory, never the data directory. Queries that can be expressed
in SQL have a ``*_SQL`` constant with a DuckDB reference implementation, and the tests compare the results.
"""
