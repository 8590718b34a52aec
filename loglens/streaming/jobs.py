"""Streaming jobs over logs, agent events and topic records.

Every job follows one shape: a streaming read, the same parsing as the batch
job, a stateful step (de-duplication and/or aggregation, checkpointed under
``<out>/checkpoint``) and a ``foreachBatch`` sink that writes each micro-batch
to its own folder under ``<out>/output`` (see ``loglens.streaming.sinks``).
``run_*`` functions process everything available and return the final result;
restarting with the same ``out_dir`` resumes from the checkpoint, so records
already processed are neither lost nor counted twice.

No job sets a watermark: every record counts however late it
arrives, so de-duplication and aggregation state is kept for all keys.  State
lives in the RocksDB state store (see ``loglens.session``), which keeps it on
local disk and in the checkpoint, not on the JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglens.plans.topic import GAME_TOPICS
from loglens.sources.topics import kafka_options, kafka_topic_stream, rate_cap
from loglens.streaming.sinks import BatchLog, Snapshots, UpsertLog

AVAILABLE_NOW = {"availableNow": True}


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    from loglens.session import run_dir
    return out_dir or run_dir(spark, name)


def start(df: DataFrame, mode: str, sink, out: str, trigger: dict | None = None,
          name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` into a foreachBatch ``sink`` with its checkpoint under ``out``.

    ``state_partitions`` sets the number of state-store partitions of a new
    checkpoint (by default the session's shuffle partition count).  The query
    runs on a copy of the session taken at start, so the setting applies to
    this stream only; a restarted stream keeps the count of its checkpoint.
    """
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", f"{out}/checkpoint")
              .trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    if not state_partitions:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _run(df, mode, sink, out, trigger, state_partitions=None):
    query = start(df, mode, sink, out, trigger, state_partitions=state_partitions)
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop repeated keys across batches; every key is remembered, so late records count once too."""
    return df.dropDuplicates(list(keys))


def _stream(spark, data_dir, table, max_files_per_trigger=None):
    from loglens.sources.tables import read_stream
    return read_stream(spark, data_dir, table, max_files_per_trigger)


# ---------------------------------------------------------------- access log

def run_stream_province_hits(spark, data_dir, out_dir=None, trigger=None, state_partitions=None):
    """Running requests per province over the access log, read as a stream."""
    from loglens.plans.geoip import ip_rules, parse_access_lines, with_province
    from loglens.sources.tables import read_lines

    out = _out(spark, out_dir, "stream_province_hits")
    lines = _stream(spark, data_dir, "access_log")
    requests = (parse_access_lines(lines).where("valid")
                .select("path", "line_no", "ip_num").dropDuplicates(["path", "line_no"]))
    rules = ip_rules(read_lines(spark, data_dir, "ip_rules"))
    counts = with_province(requests, rules).groupBy("province").agg(F.count("*").alias("hits"))
    sink = UpsertLog(f"{out}/output", ["province"])
    _run(counts, "update", sink, out, trigger, state_partitions)
    return sink.read(spark, StructType.fromDDL("province STRING, hits BIGINT"))


# ---------------------------------------------------------------- game log

def _game_events_stream(spark, data_dir):
    from loglens.plans.game import parse_game_lines
    lines = _stream(spark, data_dir, "game_log")
    return parse_game_lines(lines).where("valid").drop("line", "valid")


def run_user_last_login(spark, data_dir, out_dir=None, trigger=None, state_partitions=None):
    """Per user: logins, first and last login, merged into a keyed table per batch."""
    from loglens.plans.game import LOGIN

    out = _out(spark, out_dir, "user_last_login")
    logins = dedupe(_game_events_stream(spark, data_dir).where(F.col("kind") == LOGIN),
                    ["path", "line_no"])
    table = logins.groupBy("user").agg(F.count("*").alias("logins"),
                                       F.min("ts").alias("first_login"),
                                       F.max("ts").alias("last_login"))
    sink = UpsertLog(f"{out}/output", ["user"])
    _run(table, "update", sink, out, trigger, state_partitions)
    return sink.read(spark, StructType.fromDDL(
        "user STRING, logins BIGINT, first_login TIMESTAMP, last_login TIMESTAMP"))


def run_stream_daily_active_users(spark, data_dir, out_dir=None, trigger=None, state_partitions=None):
    """Distinct registering or logging-in users per UTC day, late lines in their own day."""
    from loglens.functions.times import utc_day
    from loglens.plans.game import LOGIN, REGISTER

    out = _out(spark, out_dir, "stream_daily_active_users")
    active = dedupe(_game_events_stream(spark, data_dir).where(F.col("kind").isin(REGISTER, LOGIN))
                    .select(utc_day(F.col("ts")).alias("day"), "user", "ts"),
                    ["day", "user"]).select("day", "user")
    dau = active.groupBy("day").agg(F.count("*").alias("dau"))
    sink = UpsertLog(f"{out}/output", ["day"])
    _run(dau, "update", sink, out, trigger, state_partitions)
    return sink.read(spark, StructType.fromDDL("day DATE, dau BIGINT"))


# ---------------------------------------------------------------- cell log

def run_stream_site_dwell(spark, data_dir, out_dir=None, trigger=None, state_partitions=None):
    """Running dwell totals per (phone, site); events de-duplicated across batches."""
    from loglens.plans.cell import ENTER, LEAVE, parse_cell_lines, signed_time

    out = _out(spark, out_dir, "stream_site_dwell")
    events = dedupe(parse_cell_lines(_stream(spark, data_dir, "cell_log")).where("valid")
                    .select("phone", "site", "ts", "kind"),
                    ["phone", "site", "kind", "ts"])
    totals = events.groupBy("phone", "site").agg(
        F.count_if(F.col("kind") == ENTER).alias("enters"),
        F.count_if(F.col("kind") == LEAVE).alias("leaves"),
        F.sum(signed_time(F.col("kind"), F.col("ts"))).alias("signed_sum"))
    sink = UpsertLog(f"{out}/output", ["phone", "site"])
    _run(totals, "update", sink, out, trigger, state_partitions)
    latest = sink.read(spark, StructType.fromDDL(
        "phone STRING, site STRING, enters BIGINT, leaves BIGINT, signed_sum BIGINT"))
    balanced = F.col("enters") == F.col("leaves")
    return latest.select("phone", "site", "enters", "leaves", balanced.alias("balanced"),
                         F.when(balanced, F.col("signed_sum")).alias("dwell"))


# ---------------------------------------------------------------- click log

def run_hourly_top_urls_per_host(spark, data_dir, out_dir=None, trigger=None, k=3,
                                 state_partitions=None):
    """Hits per (hour, url) kept in state; the top k per (hour, host) ranked on read."""
    from loglens.plans.clicks import hourly_top_urls, hourly_url_hits, parse_url_lines

    out = _out(spark, out_dir, "hourly_top_urls_per_host")
    clicks = dedupe(parse_url_lines(_stream(spark, data_dir, "url_log"))
                    .where(F.col("valid") & F.col("ts").isNotNull())
                    .select("path", "line_no", "ts", "url", "host"),
                    ["path", "line_no"])
    hits = hourly_url_hits(clicks)
    sink = UpsertLog(f"{out}/output", ["hour", "host", "url"])
    _run(hits, "update", sink, out, trigger, state_partitions)
    latest = sink.read(spark, StructType.fromDDL(
        "hour TIMESTAMP, host STRING, url STRING, hits BIGINT"))
    return hourly_top_urls(latest, k)


# ---------------------------------------------------------------- agent events

def _agent_lines_stream(spark, data_dir):
    from loglens.functions.text import decode_utf8

    events = _stream(spark, data_dir, "agent_events").dropDuplicates(["agent", "seq"])
    return events.select("agent", "seq", "received", decode_utf8(F.col("body")).alias("line"))


def run_agent_batch_word_count(spark, data_dir, out_dir=None, trigger=None, interval_s=5,
                               state_partitions=None):
    """Word counts per arrival interval; each micro-batch counts only its own events."""
    from loglens.functions.text import tokens
    from loglens.functions.times import utc_floor

    out = _out(spark, out_dir, "agent_batch_word_count")
    lines = _agent_lines_stream(spark, data_dir)
    log = BatchLog(f"{out}/output")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(utc_floor(F.col("received"), interval_s).alias("interval_start"),
                               F.explode(tokens(F.col("line"))).alias("word"))
                  .groupBy("interval_start", "word").agg(F.count("*").alias("n")))
        log.write(counts, batch_id)

    _run(lines, "append", count_batch, out, trigger, state_partitions)
    per_batch = log.read(spark, StructType.fromDDL(
        "interval_start TIMESTAMP, word STRING, n BIGINT"))
    return per_batch.groupBy("interval_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def run_running_word_count(spark, data_dir, out_dir=None, trigger=None, state_partitions=None):
    """Cumulative word counts; every batch emits all words (complete mode)."""
    from loglens.plans.agent import word_count

    out = _out(spark, out_dir, "running_word_count")
    counts = word_count(_agent_lines_stream(spark, data_dir))
    sink = Snapshots(f"{out}/output")
    _run(counts, "complete", sink, out, trigger, state_partitions)
    return sink.read(spark, StructType.fromDDL("word STRING, n BIGINT"))


def run_sliding_word_count(spark, data_dir, out_dir=None, trigger=None,
                           window="30 seconds", slide="10 seconds", state_partitions=None):
    """Word counts per sliding window of receive time."""
    from loglens.functions.text import tokens

    out = _out(spark, out_dir, "sliding_word_count")
    lines = _agent_lines_stream(spark, data_dir)
    counts = (lines.select("received", F.explode(tokens(F.col("line"))).alias("word"))
              .groupBy(F.window("received", window, slide).alias("w"), "word")
              .agg(F.count("*").alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "n"))
    sink = UpsertLog(f"{out}/output", ["window_start", "window_end", "word"])
    _run(counts, "update", sink, out, trigger, state_partitions)
    return sink.read(spark, StructType.fromDDL(
        "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, n BIGINT"))


# ---------------------------------------------------------------- topic records

def _topic_records(spark, data_dir, topics, source=None, max_files_per_trigger=None):
    from loglens.sources.topics import stored_topic_stream

    rows = source if source is not None else stored_topic_stream(
        spark, data_dir, topics, max_files_per_trigger)
    return rows.dropDuplicates(["topic", "kafka_partition", "offset"])


def run_topic_running_word_count(spark, data_dir, topics: Sequence[str] | None = GAME_TOPICS,
                                 out_dir=None, trigger=None, source=None, state_partitions=None):
    """Cumulative word counts over record values of several topics."""
    from loglens.plans.agent import word_count

    out = _out(spark, out_dir, "topic_running_word_count")
    values = _topic_records(spark, data_dir, topics, source).where(F.col("value").isNotNull())
    sink = UpsertLog(f"{out}/output", ["word"])
    _run(word_count(values, "value"), "update", sink, out, trigger, state_partitions)
    return sink.read(spark, StructType.fromDDL("word STRING, n BIGINT"))


def capped_options(kafka_servers: str, topics: Sequence[str], partitions: int, batch_seconds: float,
                   per_second: int = 100) -> dict[str, str]:
    """Reader settings that take at most ``per_second`` records a second from each partition."""
    return kafka_options(kafka_servers, topics,
                         max_offsets_per_trigger=rate_cap(per_second, batch_seconds, partitions))


def _run_capped(df, mode, sink, out, batch_seconds, state_partitions=None):
    """Take a capped batch every ``batch_seconds`` until all stored records are read.

    The cap keeps batches small.  With more state partitions than cores they would take longer
    than ``batch_seconds``, mostly to save state, and the intake would fall behind its rate.
    """
    spark = df.sparkSession
    state_partitions = state_partitions or min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    query = start(df, mode, sink, out, {"processingTime": f"{batch_seconds} seconds"}, state_partitions=state_partitions)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_topic_resume_word_count(spark, data_dir, topics: Sequence[str] | None = GAME_TOPICS,
                                out_dir=None, trigger=None, state_partitions=None, kafka_servers=None,
                                kafka_partitions=1, batch_seconds=5, per_second=100):
    """Per-batch word counts from the earliest offset, with capped intake.

    A batch starts every ``batch_seconds`` and takes at most ``per_second`` records a second
    from each partition.  Offsets are committed to the checkpoint only after a batch's
    counts are written, and a restart resumes from them; empty batches write nothing.
    With ``kafka_servers`` the records come from the ``kafka_partitions`` partitions of a Kafka
    cluster and the job keeps running; otherwise the stored records are replayed.
    """
    from loglens.functions.text import tokens
    from loglens.sources.topics import capped_topic_stream, stored_topic_stream

    out = _out(spark, out_dir, "topic_resume_word_count")
    if kafka_servers:
        source = kafka_topic_stream(spark, capped_options(kafka_servers, topics, kafka_partitions, batch_seconds, per_second))
    else:
        source = capped_topic_stream(spark, stored_topic_stream(spark, data_dir, topics), out, per_second * batch_seconds)
    values = (source.dropDuplicates(["topic", "kafka_partition", "offset"])
              .where(F.col("value").isNotNull()).select("value"))
    log = BatchLog(f"{out}/output")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(F.explode(tokens(F.col("value"))).alias("word"))
                  .groupBy("word").agg(F.count("*").alias("n"))).persist()
        if not counts.isEmpty():  # kept in the cache, so the batch is read once
            log.write(counts, batch_id)
        counts.unpersist()

    if kafka_servers:
        _run(values, "append", count_batch, out, trigger or {"processingTime": f"{batch_seconds} seconds"}, state_partitions)
    else:
        _run_capped(values, "append", count_batch, out, batch_seconds, state_partitions)
    per_batch = log.read(spark, StructType.fromDDL("word STRING, n BIGINT"))
    return per_batch.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def run_topic_resume_after_expiry(spark, data_dir, out_dir=None, state_partitions=None, batch_seconds=5, per_second=100):
    """Restart a chat topic reader from its saved positions, some of which may have expired.

    Per partition: where it resumed, what was lost and what was read.  A batch starts every
    ``batch_seconds`` and takes at most ``per_second`` records a second from each
    partition.  The start positions are kept with the run, so stopping and restarting it
    changes nothing.  Partitions that come later get theirs when they are first seen.
    """
    from loglens.plans.topic import resume_positions
    from loglens.sources.tables import read_table
    from loglens.sources.topics import capped_topic_stream, stored_topic_stream

    out = _out(spark, out_dir, "topic_resume_after_expiry")
    key = ["topic", "kafka_partition"]
    saved = read_table(spark, data_dir, "chat_offsets")

    def keep_starts() -> DataFrame:
        found = resume_positions(read_table(spark, data_dir, "chat_topic"), saved)
        found.write.mode("ignore").parquet(f"{out}/starts")
        added = found.join(spark.read.parquet(f"{out}/starts"), key, "left_anti")
        if not added.isEmpty():
            added.write.mode("append").parquet(f"{out}/starts")
        return spark.read.parquet(f"{out}/starts")

    # A partition that comes while the stream runs starts at its saved position, or else at its first record.
    starts = saved.dropDuplicates(key).select(*key, "next_offset").join(keep_starts(), key, "full").select(
        *key, F.coalesce("start_offset", "next_offset").alias("start_offset"))
    stored = stored_topic_stream(spark, data_dir, None, table="chat_topic")
    wanted = stored.join(starts, key, "left").where("start_offset IS NULL OR offset >= start_offset")
    capped = capped_topic_stream(spark, wanted.select(*key, "offset"), out, per_second * batch_seconds)
    read = capped.dropDuplicates([*key, "offset"]).groupBy(*key).agg(
        F.count("*").alias("records"), (F.max("offset") + 1).alias("end_offset"))
    sink = UpsertLog(f"{out}/output", key)
    _run_capped(read, "update", sink, out, batch_seconds, state_partitions)
    latest = sink.read(spark, StructType.fromDDL(
        "topic STRING, kafka_partition BIGINT, records BIGINT, end_offset BIGINT"))
    return keep_starts().join(latest, key, "left").select(
        *key, "saved_offset", "start_offset", "lost", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("end_offset", "start_offset").alias("end_offset"))


def _item_uses_stream(spark, data_dir, source=None, topics=GAME_TOPICS):
    from loglens.plans.topic import item_uses_of

    return item_uses_of(_topic_records(spark, data_dir, topics, source)).select("user", "ts")


def run_item_use_window_times(spark, data_dir, out_dir=None, trigger=None, source=None,
                              state_partitions=None):
    """Sorted use times per (sliding window, player), updated as records arrive."""
    from loglens.plans.topic import windowed

    out = _out(spark, out_dir, "item_use_window_times")
    groups = (windowed(_item_uses_stream(spark, data_dir, source))
              .groupBy("window_start", "window_end", "user")
              .agg(F.collect_list("ts").alias("times")))
    sink = UpsertLog(f"{out}/output", ["window_start", "window_end", "user"])
    _run(groups, "update", sink, out, trigger, state_partitions)
    latest = sink.read(spark, StructType.fromDDL(
        "window_start TIMESTAMP, window_end TIMESTAMP, user STRING, times ARRAY<TIMESTAMP>"))
    return latest.withColumn("times", F.sort_array("times"))


BURST_STATS = "window_start TIMESTAMP, window_end TIMESTAMP, user STRING, n BIGINT, first TIMESTAMP, last TIMESTAMP"


def _burst_log(out: str) -> UpsertLog:
    return UpsertLog(f"{out}/output", ["window_start", "window_end", "user"], keep_batches=True)


def _alert_store(spark: SparkSession, out: str):
    """Clients of the job's own SQLite store, a file in the job's folder."""
    from loglens.sinks.keyvalue import sqlite_store

    return sqlite_store(spark, out, "alerts.sqlite")


def publish_alerts(spark: SparkSession, out: str, batch_id: int, client_factory) -> None:
    """Bring the store in line with the groups that a saved batch changed.

    A flagged group sets key ``<user>_<window end ms>`` to gap_ms; a group that no
    longer qualifies loses its entry.  Any batch may be published again at any
    time, because the groups are taken as they stand now.
    """
    from loglens.plans.topic import MIN_USES, alert_key, score_bursts
    from loglens.sinks.keyvalue import write_key_value

    # A group that was flagged before has more uses than the minimum now.
    scored = score_bursts(_burst_log(out).current(spark, StructType.fromDDL(BURST_STATS), batch_id))
    groups = scored.where(F.col("flagged") | (F.col("n") > MIN_USES)).select(
        alert_key(F.col("user"), F.col("window_end")).alias("k"), F.col("gap_ms").alias("v"), "flagged")
    write_key_value(groups, "k", "v", client_factory, present="flagged")


def run_item_burst_alerts(spark, data_dir, out_dir=None, trigger=None, source=None,
                          client_factory=None, state_partitions=None):
    """Streaming cheat detector: flags published to a key-value store per batch.

    State per (window, player) is three numbers (count, first, last use).  Each batch
    is written once; its alerts are published from the written folder.
    """
    from loglens.plans.topic import bursts, window_stats

    out = _out(spark, out_dir, "item_burst_alerts")
    clients = client_factory or _alert_store(spark, out)
    stats = window_stats(_item_uses_stream(spark, data_dir, source))
    log = _burst_log(out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        publish_alerts(batch.sparkSession, out, batch_id, clients)

    _run(stats, "update", publish, out, trigger, state_partitions)
    return bursts(log.read(spark, StructType.fromDDL(BURST_STATS)))


def run_alert_keys_after_replay(spark, data_dir, out_dir=None, batch_id=0):
    """Entries of the alert store after the detector ran and one batch was published again."""
    from loglens.sinks.keyvalue import read_key_value

    out = _out(spark, out_dir, "alert_keys_after_replay")
    clients = _alert_store(spark, out)
    run_item_burst_alerts(spark, data_dir, out, client_factory=clients)
    publish_alerts(spark, out, batch_id, clients)
    return read_key_value(spark, clients)
