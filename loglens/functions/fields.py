"""Splitting delimited lines into positional fields.

Log lines have no header and no quoting.  Fields are addressed by zero-based
position.  Like ``String.split`` on the JVM, trailing empty fields are dropped
where a layout asks for it, so ``"a,b,,"`` has two fields while ``"a,,b"`` has
three.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, delimiter: str, drop_trailing_empty: bool = True) -> Column:
    """Array of the fields of ``line`` split on the literal ``delimiter``."""
    pattern = re.escape(delimiter)
    if drop_trailing_empty:
        line = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    return F.split(line, pattern, -1)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` of a split line, null when the line is shorter."""
    return F.get(fields, pos)


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs are kept)."""
    return F.trim(col)


def trim_blank(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+\z", "")
