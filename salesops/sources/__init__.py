"""Reading raw tables with declared schemas and publishing results."""

from salesops.sources.tables import SchemaMismatch, load_tables, read_table, lines_once, rows_once

__all__ = ["SchemaMismatch", "load_tables", "read_table", "lines_once", "rows_once",
           ]
