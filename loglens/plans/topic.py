"""Game event topic: item uses, cheat detection and delivery audits.

Records arrive as a message consumer sees them: ``topic``, ``kafka_partition``,
``offset``, ``key``, ``value`` and the broker's ``received`` time.  Rows equal
in (topic, kafka_partition, offset) are redeliveries of one record.  A value
has 13 tab-separated fields: 3 kind, 7 user, 8 item and 12 time
(``yyyy-MM-dd HH:mm:ss``).  Kind ``11`` is an item use.

The cheat detector flags a player who uses the watched item more than three
times in a 30-second window with a mean gap under one second: the gap is
(last - first) in milliseconds divided by the number of uses, truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import field, split_fields
from loglens.functions.times import floor_div, parse_iso, utc_day, utc_hour

RECORD_KEY = ["topic", "kafka_partition", "offset"]
# Topics the game servers publish their event log to.
GAME_TOPICS = ("gamelog", "gamelog-s2")
ITEM_USE = "11"
# The watched item: a strong healing potion ("strong sun water").
WATCHED_ITEM = "强效太阳水"
WINDOW = "30 seconds"
SLIDE = "15 seconds"
MIN_USES = 4
MAX_GAP_MS = 1000


def records(topic_rows: DataFrame) -> DataFrame:
    """One row per record: redeliveries collapse on (topic, partition, offset)."""
    return topic_rows.dropDuplicates(RECORD_KEY)


def split_value(value: Column) -> Column:
    return split_fields(value, "\t")


def item_uses_of(recs: DataFrame, kind: str = ITEM_USE, item: str | None = WATCHED_ITEM) -> DataFrame:
    """Well-formed uses: exactly 13 fields, the kind, the item (when given), a real time.

    Returns topic, kafka_partition, offset, user, item, ts.
    """
    split = (recs.where(F.col("value").isNotNull())
             .select(*RECORD_KEY, split_value(F.col("value")).alias("_f")))
    f = F.col("_f")
    shaped = split.where((F.size(f) == 13) & (field(f, 3) == kind))
    if item is not None:
        shaped = shaped.where(field(f, 8) == item)
    uses = shaped.select(*RECORD_KEY, field(f, 7).alias("user"), field(f, 8).alias("item"),
                         parse_iso(field(f, 12)).alias("ts"))
    return uses.where(F.col("ts").isNotNull())


def parse_item_uses(topic_rows: DataFrame) -> DataFrame:
    return item_uses_of(records(topic_rows)).select(*RECORD_KEY, "user", "ts")


def item_daily_uses(topic_rows: DataFrame) -> DataFrame:
    """Uses and distinct users per (UTC day, item) for every item."""
    uses = item_uses_of(records(topic_rows), item=None).withColumn("day", utc_day(F.col("ts")))
    per_user = uses.groupBy("day", "item", "user").agg(F.count("*").alias("n"))
    return per_user.groupBy("day", "item").agg(F.sum("n").cast("bigint").alias("uses"),
                                                F.count("*").alias("users"))


def topic_lateness(topic_rows: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Per event hour: records, late ones (over ``late_after_s``) and the largest delay."""
    values = (records(topic_rows).where(F.col("value").isNotNull())
              .select(F.get(F.split("value", "\t", -1), 12).alias("_t"), "received"))
    timed = (values.select(parse_iso(F.col("_t")).alias("ts"), "received")
             .where(F.col("ts").isNotNull()))
    delay_us = F.unix_micros("received") - F.unix_micros("ts")
    return (timed.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count("*").alias("records"),
        F.count_if(delay_us > late_after_s * 1_000_000).alias("late"),
        F.max(delay_us).alias("_max_us"))
        .select("hour", "records", "late", floor_div(F.col("_max_us"), 1_000_000).alias("max_delay_s")))


def topic_offset_audit(topic_rows: DataFrame) -> DataFrame:
    """Per (topic, partition): records, redeliveries, offset range, tombstones, latest receipt."""
    per_offset = topic_rows.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("rows"), F.max(F.col("value").isNull()).alias("tomb"),
        F.max("received").alias("received"))
    return (per_offset.groupBy("topic", "kafka_partition").agg(
        F.count("*").alias("records"), F.sum("rows").cast("bigint").alias("_rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_if("tomb").alias("tombstones"), F.max("received").alias("max_received"))
        .select("topic", "kafka_partition", "records",
                (F.col("_rows") - F.col("records")).alias("redelivered"),
                "min_offset", "max_offset", "tombstones", "max_received"))


def resume_positions(topic_rows: DataFrame, saved: DataFrame) -> DataFrame:
    """Where a reader of each partition starts again, given its saved positions.

    Returns topic, kafka_partition, saved_offset, start_offset and lost.  A partition
    starts at its smallest offset when nothing was saved or when the saved offset has
    expired; ``lost`` counts the offsets between the two.
    """
    smallest = topic_rows.groupBy("topic", "kafka_partition").agg(F.min("offset").alias("first"))
    known = saved.dropDuplicates(["topic", "kafka_partition"]).select(
        "topic", "kafka_partition", F.col("next_offset").alias("saved_offset"))
    start = F.greatest("saved_offset", "first")
    return smallest.join(known, ["topic", "kafka_partition"], "left").select(
        "topic", "kafka_partition", "saved_offset", start.alias("start_offset"),
        F.coalesce(start - F.col("saved_offset"), F.lit(0)).cast("bigint").alias("lost"))


def windowed(uses: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Each use in every sliding window holding it: window_start, window_end, user, ts."""
    return uses.select(F.window("ts", window, slide).alias("w"), "user", "ts").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user", "ts")


def window_times(uses: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Sorted use times per (window, user); a group holds only one window's uses."""
    return (windowed(uses, window, slide).groupBy("window_start", "window_end", "user")
            .agg(F.sort_array(F.collect_list("ts")).alias("times")))


def window_stats(uses: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Per (window, user): n, first and last use.  Constant-size state per group."""
    return (windowed(uses, window, slide).groupBy("window_start", "window_end", "user")
            .agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))


def gap_ms(n: Column, first: Column, last: Column) -> Column:
    """Mean gap: (last - first) in ms divided by n, truncated toward zero."""
    span = F.unix_millis(last) - F.unix_millis(first)
    return (span / n).cast("bigint")


def score_bursts(stats: DataFrame, min_uses: int = MIN_USES, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Window statistics with ``gap_ms`` and whether the group is ``flagged``."""
    scored = stats.withColumn("gap_ms", gap_ms(F.col("n"), F.col("first"), F.col("last")))
    return scored.withColumn("flagged", (F.col("n") >= min_uses) & (F.col("gap_ms") < max_gap_ms))


def bursts(stats: DataFrame, min_uses: int = MIN_USES, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Flagged (window, user) groups from window statistics."""
    return (score_bursts(stats, min_uses, max_gap_ms).where("flagged")
            .select("window_start", "window_end", "user", F.col("n").cast("bigint").alias("n"),
                    "gap_ms"))


def alert_key(user: Column, window_end: Column) -> Column:
    """Alert key ``<user>_<window end in epoch ms>``: a replay rewrites the same key."""
    return F.concat_ws("_", user, F.unix_millis(window_end).cast("string"))


# ---------------------------------------------------------------- jobs

def _rows(spark, data_dir):
    from loglens.sources.tables import read_table
    return read_table(spark, data_dir, "game_topic")


def run_parse_item_uses(spark, data_dir):
    return parse_item_uses(_rows(spark, data_dir))


def run_item_daily_uses(spark, data_dir):
    return item_daily_uses(_rows(spark, data_dir))


def run_topic_lateness(spark, data_dir):
    return topic_lateness(_rows(spark, data_dir))


def run_topic_offset_audit(spark, data_dir):
    return topic_offset_audit(_rows(spark, data_dir))


def run_item_bursts_batch(spark, data_dir):
    return bursts(window_stats(parse_item_uses(_rows(spark, data_dir))))


# ---------------------------------------------------------------- SQL cross-check
# DuckDB statements over the raw table, written independently of the code
# above; tests compare the two.

TOPIC_SQL_CTE = r"""
recs AS (
  SELECT DISTINCT ON (topic, kafka_partition, "offset") topic, kafka_partition, "offset", value, received
  FROM game_topic
), split AS (
  SELECT topic, kafka_partition, "offset", received,
         string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM recs WHERE value IS NOT NULL
), uses AS (
  SELECT topic, kafka_partition, "offset", f[8] AS user, f[9] AS item,
         try_strptime(f[13], '%Y-%m-%d %H:%M:%S') AS ts
  FROM split
  WHERE len(f) = 13 AND f[4] = '11'
    AND regexp_full_match(f[13], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[13], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

PARSE_ITEM_USES_SQL = f"""WITH {TOPIC_SQL_CTE}
SELECT topic, kafka_partition, "offset", user, ts FROM uses WHERE item = '强效太阳水'"""

ITEM_DAILY_USES_SQL = f"""WITH {TOPIC_SQL_CTE}
SELECT CAST(ts AS DATE) AS day, item, count(*) AS uses, count(DISTINCT user) AS users
FROM uses GROUP BY 1, 2"""

TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, kafka_partition, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS redelivered, min("offset") AS min_offset,
       max("offset") AS max_offset, count(DISTINCT "offset") FILTER (WHERE value IS NULL) AS tombstones,
       max(received) AS max_received
FROM game_topic GROUP BY topic, kafka_partition"""

TOPIC_LATENESS_SQL = r"""WITH recs AS (
  SELECT DISTINCT ON (topic, kafka_partition, "offset") value, received FROM game_topic
  WHERE value IS NOT NULL
), timed AS (
  SELECT received, string_split(value, chr(9))[13] AS t FROM recs
), ok AS (
  SELECT received, try_strptime(t, '%Y-%m-%d %H:%M:%S') AS ts FROM timed
  WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT date_trunc('hour', ts) AS hour, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(received) - epoch_us(ts) > 60000000) AS late,
       CAST(floor(max(epoch_us(received) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM ok WHERE ts IS NOT NULL GROUP BY 1"""

ITEM_BURSTS_SQL = f"""WITH {TOPIC_SQL_CTE}, watched AS (
  SELECT user, ts FROM uses WHERE item = '强效太阳水'
), placed AS (
  SELECT user, ts, to_timestamp(floor(epoch(ts) / 15) * 15 - k * 15) AS window_start
  FROM watched, (SELECT range AS k FROM range(0, 2))
), stats AS (
  SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, user, count(*) AS n,
         CAST(trunc((epoch_ms(max(ts)) - epoch_ms(min(ts))) / count(*)) AS BIGINT) AS gap_ms
  FROM placed GROUP BY 1, 2, 3)
SELECT window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end, user, n, gap_ms FROM stats WHERE n > 3 AND gap_ms < 1000"""

ALERT_KEYS_SQL = f"""
SELECT user || '_' || epoch_ms(window_end) AS key, CAST(gap_ms AS VARCHAR) AS value FROM ({ITEM_BURSTS_SQL})"""

TOPIC_RESUME_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, kafka_partition, "offset" AS o FROM chat_topic
), starts AS (
  SELECT r.topic, r.kafka_partition, any_value(c.next_offset) AS saved, min(o) AS first
  FROM recs r LEFT JOIN chat_offsets c ON c.topic = r.topic AND c.kafka_partition = r.kafka_partition GROUP BY ALL
), placed AS (
  SELECT *, CASE WHEN saved IS NULL OR saved < first THEN first ELSE saved END AS start FROM starts)
SELECT p.topic, p.kafka_partition, saved, start, CASE WHEN saved < first THEN first - saved ELSE 0 END AS lost,
       count(*) FILTER (WHERE o >= start) AS records, coalesce(max(o) FILTER (WHERE o >= start) + 1, start) AS end_offset
FROM placed p JOIN recs r ON r.topic = p.topic AND r.kafka_partition = p.kafka_partition
GROUP BY p.topic, p.kafka_partition, saved, start, first"""
