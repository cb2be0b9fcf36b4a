"""Readers for the operational source tables and for database extracts."""

from tidemark.sources.tables import SourceTables, read_source

__all__ = ["SourceTables", "read_source"]
