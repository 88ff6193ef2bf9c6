"""Readers and writers for the order-line tables and job outputs."""

from orderlens.sources.tables import TABLE_SCHEMAS, read_raw_csv, read_table

__all__ = ["TABLE_SCHEMAS", "read_table", "read_raw_csv"]
