"""Reading input tables with declared schemas and writing results to new locations."""

from shelfscope.sources.tables import SchemaMismatch, Tables, read_table
from shelfscope.sources.sinks import new_output_dir, work_root, write_table, write_text

__all__ = [
    "SchemaMismatch",
    "Tables",
    "read_table",
    "new_output_dir",
    "work_root",
    "write_table",
    "write_text",
]
