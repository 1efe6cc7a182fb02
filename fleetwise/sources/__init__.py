"""Declared schemas and readers for the fleet and catalog tables."""

from fleetwise.sources.tables import SCHEMAS, read_table, register_tables, stream_table

__all__ = ["SCHEMAS", "read_table", "register_tables", "stream_table"]
