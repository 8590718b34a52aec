"""Scorecard of the line logs: how much arrived, and how much of it is readable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans import cell, clicks, game, geoip, people
from loglens.sources.tables import read_lines

# The parser that decides, for each log, whether a line is valid.
PARSERS = {
    "cell_log": cell.parse_cell_lines,
    "cell_sites": cell.parse_site_lines,
    "url_log": clicks.parse_url_lines,
    "ip_rules": geoip.parse_rule_lines,
    "access_log": geoip.parse_access_lines,
    "game_log": game.parse_game_lines,
    "person_lines": people.parse_person_lines,
}


def line_quality(parsed: DataFrame) -> DataFrame:
    """One row, also for an empty log: stored rows, distinct lines and rejected lines."""
    per_line = parsed.groupBy("path", "line_no").agg(
        F.count("*").alias("rows"), F.bool_and("valid").alias("valid"))
    return per_line.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                        F.count("*").alias("lines"), F.count_if(~F.col("valid")).alias("rejected"))


def run_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log: log, rows, lines, rejected."""
    reports = [line_quality(parse(read_lines(spark, data_dir, log))).select(F.lit(log).alias("log"), "*")
               for log, parse in PARSERS.items()]
    return reduce(DataFrame.unionByName, reports)
