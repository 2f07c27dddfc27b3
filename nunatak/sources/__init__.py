"""Scans and sinks: Parquet tables with checked schemas, CSV, descriptor text, writers."""
