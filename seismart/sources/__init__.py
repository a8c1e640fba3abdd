"""Readers and writers for input tables, CSV files, RDF files and Parquet tables."""
