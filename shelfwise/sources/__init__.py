"""Readers and writers of the retail tables."""

from shelfwise.sources.tables import RawTables, read_raw_tables, read_table

__all__ = ["RawTables", "read_raw_tables", "read_table"]
