"""Readers and writers for the tables, the window archive, the corpus and GeoJSON maps."""
