"""Next-row lookups along ordered sequences, safe for hot keys.

Pairing an event with the one that follows it (an enter with its leave, a
login with its logout, a range with the next range) is a ``lead`` over the
key's events in order.  A plain window puts every event of a key into one
task, which breaks down when one key holds a large share of the data.

Here each key's sequence is cut into buckets (an hour of event time, a /16
block of addresses).  ``lead`` runs within each (key, bucket) piece.  Only the
last row of each piece goes on to a second ``lead`` over the key's pieces, where
it takes the first row of the next non-empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              carry: Sequence[str], next_col: str = "next") -> DataFrame:
    """Add ``next_col``: a struct of ``carry`` taken from the following row.

    Rows follow each other within ``keys`` in ascending ``order``; ``bucket``
    must not decrease along that order.  The last row of a key gets null.  Rows
    with a null key or bucket follow nothing and are left out.  The two branches use
    the same columns, so Spark shuffles the rows once for both, and ties in ``order`` are
    settled by the other columns, so both agree on which row of a piece is the last.
    All columns of ``df`` are therefore shuffled; leave out those that nothing needs.
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", bucket)
    for col in [*keys, "_bucket"]:
        rows = rows.where(F.col(col).isNotNull())
    others = [c for c in df.columns if c not in {*keys, *order}]
    piece = Window.partitionBy(*keys, "_bucket").orderBy(*order, *others)
    rows = rows.select(
        "*", F.lead(F.lit(True)).over(piece).isNull().alias("_last"),
        F.struct(*[F.lead(c).over(piece).alias(c) for c in carry]).alias(next_col),
        F.struct(*[F.first(c).over(piece).alias(c) for c in carry]).alias("_first"))

    by_key = Window.partitionBy(*keys).orderBy("_bucket") if keys else Window.orderBy("_bucket")
    inside = rows.where(~F.col("_last"))
    bridged = rows.where("_last").withColumn(next_col, F.lead("_first").over(by_key))
    return inside.unionByName(bridged).drop("_bucket", "_last", "_first")


# How the total of the earlier pieces joins a running value, by aggregate.
_JOINED = {F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), F.max: F.greatest, F.min: F.least}


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column | None,
                 aggregate, value: Column, col: str) -> DataFrame:
    """Add ``col``: ``aggregate`` of ``value`` over the key's rows up to this one, ties included.

    ``aggregate`` is ``F.sum``, ``F.max`` or ``F.min``.  ``bucket`` must not decrease along
    ``order``.  As in ``with_next``, each task handles one piece of a key's sequence, and the
    total of the pieces before it comes from a table with one row per piece.  Where even the
    busiest key has few rows, ``bucket`` may be None; each key is then one piece, without a join.
    Equal keys belong together, null ones too.
    """
    keys = list(keys)
    if bucket is None:
        running = aggregate(value).over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(col, _JOINED[aggregate](running, F.lit(None)))
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    piece = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    totals = rows.groupBy(*keys, "_bucket").agg(aggregate("_value").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate([*keys, "_bucket"])],
                           aggregate("_total").over(earlier).alias("_before"))
    same_piece = F.lit(True)
    for i, k in enumerate([*keys, "_bucket"]):
        same_piece = same_piece & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    running = rows.withColumn("_value", aggregate("_value").over(piece)).join(before, same_piece, "left")
    return running.withColumn(col, _JOINED[aggregate](F.col("_value"), F.col("_before"))).drop(
        "_bucket", "_value", "_before", *before.columns)


def with_nearest(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, carry: Sequence[str] = (),
                 after: bool = False, bucket_s: int = 3600, col: str = "nearest") -> DataFrame:
    """An as-of join: each left row with the latest row of ``right`` at or before its time.

    With ``after``, it is the earliest at or after its time.  Both sides have ``keys`` and the
    timestamp ``time``; ``col`` is a struct of ``time`` and ``carry`` from the right row, null
    when there is none or a key is null.  Both sides become one sequence per key, so no
    pair of rows is ever formed.
    """
    match = F.struct(time, *carry)
    marks = right.dropna(subset=[*keys, time]).select(*keys, time, match.alias("_mark"), F.lit(False).alias("_left"))
    rows = left.withColumn("_left", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    slot = F.floor(F.unix_seconds(time) / bucket_s)
    found = with_running(rows, keys, [F.desc(time) if after else F.asc(time)], -slot if after else slot,
                         F.min if after else F.max, F.col("_mark"), col)
    return found.where("_left").drop("_left", "_mark")
