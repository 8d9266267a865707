"""Readers and writers: tables by name, CSV, text lines, literal rows and per-slice export."""

from quarry.sources.csv import read_csv, read_csv_headerless, write_csv
from quarry.sources.export import export_slices
from quarry.sources.literal import from_values
from quarry.sources.tables import load_table, table_path
from quarry.sources.text import read_text_lines, write_text_lines

__all__ = ["export_slices", "from_values", "load_table", "read_csv", "read_csv_headerless",
           "read_text_lines", "table_path", "write_csv", "write_text_lines"]
