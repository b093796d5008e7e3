"""Declared table specs, typed readers, literal rows and sinks."""

from ledgerlake.sources.models import CAMP_FEED, CAMP_MODEL, EXPENSE_MODEL
from ledgerlake.sources.tables import (align_by_name, conform, create_table, from_rows, insert_select,
                                       read_model, read_table, read_tables, table_path)

__all__ = [
    "CAMP_FEED", "CAMP_MODEL", "EXPENSE_MODEL", "align_by_name", "conform", "create_table", "from_rows",
    "insert_select", "read_model", "read_table", "read_tables", "table_path",
]
