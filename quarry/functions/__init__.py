"""Column expressions shared by the operators; all run inside the JVM (no Python UDFs)."""

from quarry.functions.binning import equal_width_bin
from quarry.functions.hashing import unit_hash
from quarry.functions.render import plain_text
from quarry.functions.text import (count_csv_fields, normalise, split_commas, split_csv_line, split_on_spaces,
                                   strip_double_quotes)

__all__ = ["count_csv_fields", "equal_width_bin", "normalise", "plain_text", "split_commas", "split_csv_line",
           "split_on_spaces", "strip_double_quotes", "unit_hash"]
