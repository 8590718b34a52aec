"""File sinks: delimited text, JSON lines and one folder per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(df: DataFrame, sep: str) -> Column:
    """One text line per row; a null becomes an empty field so positions hold."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write rows as delimited text lines (no header, no quoting)."""
    df.select(delimited_line(df, sep).alias("value")).write.mode(mode).text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines, writing null fields explicitly instead of omitting them."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_per_key(df: DataFrame, key: str, order: Sequence[str], path: str,
                  sep: str = "\t", mode: str = "errorifexists") -> None:
    """One output folder per distinct ``key``, rows inside sorted by ``order``.

    Rows are range-partitioned by key (so a folder is written by one task and
    keys are spread by sampling rather than hashing) and sorted within each
    task; the key itself becomes the folder name.
    """
    body = [c for c in df.columns if c != key]
    lines = df.select(F.col(key), *[F.col(c) for c in body])
    text = delimited_line(lines.select(*body), sep)
    (lines.repartitionByRange(key).sortWithinPartitions(key, *order)
     .select(F.col(key), text.alias("value"))
     .write.mode(mode).partitionBy(key).text(path))
