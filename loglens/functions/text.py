"""Decoding event bodies and splitting lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(body: Column) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def tokens(line: Column) -> Column:
    """Words of a line, split on single U+0020 spaces.

    Trailing spaces are removed first.  An empty line gives one empty word and
    a line of only spaces gives none; leading and doubled spaces give empty
    words.  Case, punctuation, tabs and other characters are kept.
    """
    stripped = F.regexp_replace(line, " +\\z", "")
    return F.when((line != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1))
