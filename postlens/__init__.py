"""Ingest, map, count and classify short geotagged posts with PySpark."""

__version__ = "0.1.0"
