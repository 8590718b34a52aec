"""The history of cell events: a table by event day, kept up to date with daily deliveries of log files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import utc_day
from loglens.operators.quarantine import distinct_lines
from loglens.plans.cell import CELL_EVENTS_SQL_CTE, file_day, parse_cell_lines
from loglens.session import discard, file_system, materialize, run_dir
from loglens.sources.tables import read_lines

EVENT = ["phone", "site", "ts", "kind", "day"]
HISTORY = "phone STRING, site STRING, ts TIMESTAMP, kind STRING, delivered DATE, day DATE"


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The events of a history table, none if it wasn't written yet."""
    files, folder = file_system(spark, table)
    return spark.read.schema(HISTORY).parquet(table) if files.exists(folder) else spark.createDataFrame([], HISTORY)


def load_delivery(parsed: DataFrame, delivered: datetime.date, out_dir: str) -> None:
    """Merge one delivery of parsed cell lines into ``<out_dir>/history``.

    An event keeps the earliest delivery that holds it, so deliveries may come in any order
    and more than once.  Only event days with a change are written again, each whole;
    other days are not even read.  Rejected lines replace those of the same delivery in
    ``<out_dir>/quarantine``.  If a load stops half way, load the delivery again.
    """
    spark, table = parsed.sparkSession, f"{out_dir}/history"
    distinct_lines(parsed.where("NOT valid")).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/delivered={delivered}")
    events = parsed.where("valid").withColumns(
        {"day": utc_day(F.col("ts")), "delivered": F.lit(delivered), "known": F.lit(None).cast("date")}).select(
        *EVENT, "delivered", "known").distinct()
    days = [r.day for r in events.select("day").distinct().collect()]
    stored = read_history(spark, table).where(F.col("day").isin(days)).withColumn("known", F.col("delivered"))
    merged = materialize(events.unionByName(stored).groupBy(*EVENT).agg(
        F.min("delivered").alias("delivered"), F.min("known").alias("known")), "merged-days")
    changed = [r.day for r in merged.where("NOT delivered <=> known").select("day").distinct().collect()]
    if changed:
        # A rebalanced day has few files, and a large one several tasks.
        (merged.where(F.col("day").isin(changed)).drop("known").hint("rebalance", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    discard(merged)


def run_cell_history_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all deliveries of the cell log, one at a time, and return the history.

    A delivery is what the log files of one day's folder hold.  The last one is loaded again
    at the end, as its folder may have filled up in the meantime.
    """
    out = out_dir or run_dir(spark, "cell_history_load")
    parsed = parse_cell_lines(read_lines(spark, data_dir, "cell_log")).withColumn("delivery", file_day(F.col("path")))
    # Saved by delivery, so that each load reads its own lines only.
    saved = materialize(parsed.where("delivery IS NOT NULL"), "deliveries", ["delivery"])
    deliveries = sorted(r.delivery for r in saved.select("delivery").distinct().collect())
    for delivery in deliveries + deliveries[-1:]:
        load_delivery(saved.where(F.col("delivery") == delivery), delivery, out)
    discard(saved)
    return read_history(spark, f"{out}/history").select("phone", "site", "ts", "kind", "day", "delivered")


# ---------------------------------------------------------------- SQL cross-check

CELL_HISTORY_SQL = f"""WITH {CELL_EVENTS_SQL_CTE}
SELECT phone, site, ts, kind, CAST(ts AS DATE), min(strptime(regexp_extract(path, '(^|/)([0-9]{{8}})/', 2), '%Y%m%d')::DATE)
FROM cell_checked WHERE ok AND ts IS NOT NULL AND regexp_matches(path, '(^|/)[0-9]{{8}}/') GROUP BY ALL"""
