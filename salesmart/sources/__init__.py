"""Table schemas, the star reader and the typed loaders."""

from salesmart.sources.schema import CELL, TABLES
from salesmart.sources.star import Star, read_table, table_path

__all__ = ["CELL", "TABLES", "Star", "read_table", "table_path"]
