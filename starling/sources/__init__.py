"""Readers for the raw inputs: landed tables, JSON and CSV files, labels, SAS, JDBC."""

from starling.sources.raw import RawTables, read_raw

__all__ = ["RawTables", "read_raw"]
