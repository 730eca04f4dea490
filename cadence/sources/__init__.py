"""Readers for the raw inputs and writers for report tables."""

from cadence.sources.tables import (
    INPUT_TABLES,
    SCHEMAS,
    read_csv,
    read_json,
    read_table,
    table_path,
)

__all__ = ["INPUT_TABLES", "SCHEMAS", "read_csv", "read_json", "read_table", "table_path"]
