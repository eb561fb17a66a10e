"""Readers: the typed raw tables and the raw CSV text of extract batches."""

from sprocket.sources.tables import read_bronze, read_evenly, read_table, table_scan

__all__ = ["read_bronze", "read_evenly", "read_table", "table_scan"]
