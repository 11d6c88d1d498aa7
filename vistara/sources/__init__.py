"""Readers for the source tables and message logs, and table sinks."""

from vistara.sources.tables import TABLE_SCHEMAS, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path"]
