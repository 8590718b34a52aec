"""Streams that follow visitors: players who fall silent, and clicks that never arrive."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.functions.fields import field, split_fields, trim_spaces
from loglens.functions.net import ipv4_number
from loglens.functions.times import floor_div
from loglens.operators.sequence import with_next
from loglens.plans.clicks import parse_url_lines
from loglens.plans.game import GAME_SQL_CTE, LOGOUT, parse_game_lines
from loglens.plans.geoip import GEO_SQL_CTE, parse_access_lines
from loglens.session import run_dir
from loglens.sources.tables import read_stream
from loglens.streaming.jobs import AVAILABLE_NOW, start
from loglens.streaming.sinks import BatchLog, UpsertLog

SILENCE_S = 1800
LANDING_S = 60


# ---------------------------------------------------------------- silent players

def activity_slots(events: DataFrame, silence_s: int = SILENCE_S) -> DataFrame:
    """Per player and slot of ``silence_s``: first and last line, and whether a logout came last.

    Two lines of one slot are never a silence apart, so this is all that silences depend on.
    It stays small for the busiest player, and repeated lines don't change it.
    """
    last = F.max(F.struct("ts", (F.col("kind") == LOGOUT).alias("logout"))).alias("l")
    return events.groupBy("user", floor_div(F.unix_seconds("ts"), silence_s).alias("slot")).agg(
        F.min("ts").alias("first"), last).select("user", "slot", "first", F.col("l.ts").alias("last"), F.col("l.logout").alias("logout"))


def silences(slots: DataFrame, silence_s: int = SILENCE_S) -> DataFrame:
    """Every silence longer than ``silence_s`` that didn't begin with a logout.

    The latest line of any player is the clock, so a player who hasn't come back is
    reported as soon as others have played on for long enough.
    """
    clock = slots.agg(F.max("last")).first()[0]
    rows = with_next(slots, ["user"], ["slot"], floor_div(F.col("slot"), 48), ["first"])
    until = F.coalesce("next.first", F.lit(clock))
    return rows.where(~F.col("logout") & (F.unix_seconds(until) - F.unix_seconds("last") > silence_s)).select(
        "user", F.col("last").alias("last_ts"), F.col("next.first").alias("back_ts"))


def _slot_table(out_dir: str) -> UpsertLog:
    return UpsertLog(f"{out_dir}/output", ["user", "slot"])


def read_silent_players(spark: SparkSession, out_dir: str) -> DataFrame:
    """The silences as they stand after the latest batch; call it at any time while the stream runs."""
    return silences(_slot_table(out_dir).read(spark, StructType.fromDDL(
        "user STRING, slot BIGINT, first TIMESTAMP, last TIMESTAMP, logout BOOLEAN")))


def run_silent_players(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                       state_partitions: int | None = None) -> DataFrame:
    """Players who went silent for over half an hour without logging out, from the game log as a stream.

    A late line counts at its own time: it can end a silence earlier or disprove it.
    """
    out = out_dir or run_dir(spark, "silent_players")
    slots = activity_slots(parse_game_lines(read_stream(spark, data_dir, "game_log")).where("valid"))
    query = start(slots, "update", _slot_table(out), out, trigger, state_partitions=state_partitions)
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return read_silent_players(spark, out)


# ---------------------------------------------------------------- clicks that land

def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def landings(click_lines: DataFrame, access_lines: DataFrame, within_s: int = LANDING_S) -> DataFrame:
    """Clicks as (path, line_no, ts, host, landed_ts): once with null, then once per second in which they land.

    Both inputs may be streams.  A click meets the requests of the same address to the same
    host within ``within_s`` seconds.  Both sides are cut into slots of that length, so the
    state to search for one row is small however busy an address is, and requests of the same
    second count as one.
    """
    def text_field(delimiter, i):
        return field(split_fields(F.col("line"), delimiter, drop_trailing_empty=False), i)

    clicks = (parse_url_lines(click_lines).where(F.col("valid") & F.col("ts").isNotNull())
              .select("path", "line_no", "ts", "host", ipv4_number(trim_spaces(text_field("\t", 2))).alias("address"))
              .where("address IS NOT NULL").dropDuplicates(["path", "line_no"]))
    requests = (parse_access_lines(access_lines).where(F.col("valid") & F.col("ts").isNotNull())
                .select(F.col("ip_num").alias("from_address"), _ascii_lower(text_field("|", 2)).alias("to_host"),
                        F.col("ts").alias("landed_ts"))
                .where("to_host IS NOT NULL").dropDuplicates(["from_address", "to_host", "landed_ts"])
                .withColumn("in_slot", floor_div(F.unix_seconds("landed_ts"), within_s)))
    slot = floor_div(F.unix_seconds("ts"), within_s)
    wait = F.unix_seconds("landed_ts") - F.unix_seconds("ts")
    met = clicks.withColumn("slot", F.explode(F.array(slot, slot + 1))).join(
        requests, (F.col("address") == F.col("from_address")) & (_ascii_lower(F.col("host")) == F.col("to_host"))
        & (F.col("slot") == F.col("in_slot")) & wait.between(0, within_s))
    columns = ["path", "line_no", "ts", "host", "landed_ts"]
    return clicks.withColumn("landed_ts", F.lit(None).cast("timestamp")).select(columns).unionByName(met.select(columns))


def first_landings(found: DataFrame) -> DataFrame:
    """One row per click, with the earliest second in which it landed."""
    return found.groupBy("path", "line_no", "ts", "host").agg(F.min("landed_ts").alias("landed_ts"))


def run_click_landings(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                       state_partitions: int | None = None) -> DataFrame:
    """Every click with the visitor's first request to the clicked host within a minute, or null if it got lost.

    Click log and access log are joined as streams; either side may come first or late.
    """
    out = out_dir or run_dir(spark, "click_landings")
    log = BatchLog(f"{out}/output")
    found = landings(read_stream(spark, data_dir, "url_log"), read_stream(spark, data_dir, "access_log"))
    query = start(found, "append", lambda batch, n: log.write(first_landings(batch), n), out, trigger,
                  state_partitions=state_partitions)
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return first_landings(log.read(spark, StructType.fromDDL(
        "path STRING, line_no BIGINT, ts TIMESTAMP, host STRING, landed_ts TIMESTAMP")))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw tables; tests compare them with the code above.

SILENT_PLAYERS_SQL = f"""WITH {GAME_SQL_CTE}, moments AS (
  SELECT user, ts, bool_or(kind = '3') AS logout FROM events GROUP BY ALL
), steps AS (
  SELECT *, lead(ts) OVER (PARTITION BY user ORDER BY ts) AS back FROM moments)
SELECT user, ts, back FROM steps
WHERE NOT logout AND epoch(coalesce(back, (SELECT max(ts) FROM events))) - epoch(ts) > 1800"""

CLICK_LANDINGS_SQL = f"""WITH {GEO_SQL_CTE}, click_parts AS (
  SELECT DISTINCT path, line_no, string_split(line, chr(9)) AS f FROM url_log
), click_rows AS (
  SELECT path, line_no, try_strptime(f[1], '%Y%m%d%H%M%S') AS ts, trim(f[3], ' ') AS ip,
         regexp_extract(f[2], '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?(\\[[^\\]]*\\]|[^\\[/?#:@][^/?#:@]*)', 1) AS host
  FROM click_parts WHERE regexp_full_match(f[1], '[0-9]{{14}}')
), addressed AS (
  SELECT *, list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS o FROM click_rows
  WHERE ts IS NOT NULL AND host <> '' AND regexp_full_match(ip, '([0-9]{{1,3}}\\.){{3}}[0-9]{{1,3}}')
), asked AS (
  SELECT r.ip_num, lower(o.f[3]) AS host, r.ts FROM requests r JOIN access_ok o USING (path, line_no))
SELECT c.path, c.line_no, c.ts, c.host, min(a.ts)
FROM addressed c LEFT JOIN asked a ON a.ip_num = o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4]
  AND a.host = lower(c.host) AND a.ts BETWEEN c.ts AND c.ts + INTERVAL 60 SECOND
WHERE list_max(o) <= 255 GROUP BY ALL"""
