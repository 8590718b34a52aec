"""Top-k rankings.

Ranks are dense row numbers: ties are broken by explicit keys and never add
rows.  ``row_number() <= k`` over a window is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task ships at
most k rows per group and a hot group never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, by ``order``."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k with ranks; planned as ``TakeOrderedAndProject`` (no full sort)."""
    best = df.orderBy(*order).limit(k)
    # Number the k survivors; the window runs over at most k rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Global sort by ``(column, "asc" | "desc")`` keys, in order of importance.

    Spark range-partitions on sampled bounds and sorts each range, so the sort
    spreads over tasks; nulls go first for ascending and last for descending keys.
    """
    order = [F.desc(c) if direction == "desc" else F.asc(c) for c, direction in keys]
    return df.orderBy(*order)
