"""Exact row positions and positional pairing without a single-task sort.

A global ``row_number()`` without partitioning sorts every row in one task.
Here rows are range-partitioned by a unique order key and saved once (so the
sampled partition bounds cannot change between passes); each partition
numbers its rows locally, and a table with one row per partition turns the
partition sizes into starting offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize


def with_position(df: DataFrame, order: Sequence[str], col: str = "pos") -> DataFrame:
    """Add ``col``: the 0-based position of each row in ascending ``order``.

    ``order`` must be unique per row, otherwise positions are not defined.
    """
    spread = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()),
                         "positions")
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    sizes = spread.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                    right_order: Sequence[str]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (by their orders).

    Both sides need a unique order key.  Unequal lengths fail the job.
    """
    lpos = with_position(left, left_order, "_pos")
    rpos = with_position(right, right_order, "_pos")
    n_left, n_right = lpos.count(), rpos.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip {n_left} rows with {n_right} rows")
    clash = set(left.columns) & set(right.columns)
    renamed = rpos
    for c in clash:
        renamed = renamed.withColumnRenamed(c, f"right_{c}")
    return lpos.join(renamed, "_pos").orderBy("_pos").drop("_pos")
