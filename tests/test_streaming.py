"""Streaming jobs resume from their checkpoint without loss or double counting."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from loglens.plans import agent, cell, geoip
from loglens.streaming import jobs as streams
from tests.compare import normalise


def _copy_table(spark, src_dir, dst_dir, name):
    spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).write.parquet(
        os.path.join(dst_dir, f"{name}.parquet"))


def _append(df, dst_dir, name):
    df.write.mode("append").parquet(os.path.join(dst_dir, f"{name}.parquet"))


def test_province_hits_resume_with_redelivered_lines(spark, odd, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    _copy_table(spark, odd, data, "ip_rules")
    access = spark.read.parquet(os.path.join(odd, "access_log.parquet"))
    first = access.where(F.crc32("path") % 2 == 0)
    _append(first, data, "access_log")
    streams.run_stream_province_hits(spark, data, out)
    # The second delivery holds new lines plus copies of lines already counted.
    _append(access.where(F.crc32("path") % 2 == 1).unionByName(first.limit(50)), data, "access_log")
    resumed = streams.run_stream_province_hits(spark, data, out)
    batch = geoip.province_hits(geoip.with_province(
        geoip.access_requests(access), geoip.ip_rules(spark.read.parquet(
            os.path.join(odd, "ip_rules.parquet")))))
    assert normalise(resumed.collect()) == normalise(batch.collect())


def test_site_dwell_resume(spark, odd, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    log = spark.read.parquet(os.path.join(odd, "cell_log.parquet"))
    _append(log.where(F.col("line_no") % 3 == 0), data, "cell_log")
    streams.run_stream_site_dwell(spark, data, out)
    _append(log.where(F.col("line_no") % 3 != 0), data, "cell_log")
    _append(log.where(F.col("line_no") % 3 == 0), data, "cell_log")
    resumed = streams.run_stream_site_dwell(spark, data, out)
    batch = cell.site_dwell(cell.cell_events(log))
    assert normalise(resumed.collect()) == normalise(batch.collect())


def test_running_and_batch_word_counts_agree(spark, odd, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    events = spark.read.parquet(os.path.join(odd, "agent_events.parquet"))
    _append(events.where(F.col("seq") % 2 == 0), data, "agent_events")
    out_running = os.path.join(scratch_dir, "running")
    out_batches = os.path.join(scratch_dir, "batches")
    streams.run_running_word_count(spark, data, out_running)
    streams.run_agent_batch_word_count(spark, data, out_batches)
    _append(events.where(F.col("seq") % 2 == 1), data, "agent_events")
    running = streams.run_running_word_count(spark, data, out_running)
    per_interval = streams.run_agent_batch_word_count(spark, data, out_batches)
    batch = agent.word_count(agent.agent_lines(events))
    assert normalise(running.collect()) == normalise(batch.collect())
    summed = per_interval.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    assert normalise(summed.collect()) == normalise(batch.collect())


def _topic_rows(spark, rows):
    # Topic records made up for the test: 13 tab-separated fields, kind 11, the
    # watched item, player in field 7 and time in field 12.
    def value(user, ts):
        fields = ["1", "1", "9", "11", "1.1.1.1", "7", "10", user, "强效太阳水", "1", "0", "3", ts]
        return "\t".join(fields)

    import datetime
    data = [("gamelog", 0, off, None, value(user, ts),
             datetime.datetime(2025, 10, 1, 12, 0, 0)) for off, user, ts in rows]
    return spark.createDataFrame(
        data, "topic STRING, kafka_partition INT, offset BIGINT, key STRING, value STRING, "
              "received TIMESTAMP")


def test_late_use_completes_a_burst(spark, scratch_dir):
    from loglens.plans import topic
    from loglens.sinks.keyvalue import SqliteKeyValue

    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    first = _topic_rows(spark, [(0, "p1", "2025-10-01 10:00:01"), (1, "p1", "2025-10-01 10:00:02"),
                                (2, "p1", "2025-10-01 10:00:03"), (3, "p2", "2025-10-01 11:00:00")])
    _append(first, data, "game_topic")
    assert streams.run_item_burst_alerts(spark, data, out).count() == 0
    # A late use of p1 in the same windows, plus a redelivery of offset 0.
    late = _topic_rows(spark, [(4, "p1", "2025-10-01 10:00:04"), (0, "p1", "2025-10-01 10:00:01")])
    _append(late, data, "game_topic")
    flagged = streams.run_item_burst_alerts(spark, data, out)
    batch = topic.bursts(topic.window_stats(topic.parse_item_uses(
        spark.read.parquet(os.path.join(data, "game_topic.parquet")))))
    assert normalise(flagged.collect()) == normalise(batch.collect())
    assert {(r.user, r.n, r.gap_ms) for r in flagged.collect()} == {("p1", 4, 750)}
    store = SqliteKeyValue(os.path.join(out, "alerts.sqlite"))
    assert sorted(v for _, v in store.items()) == ["750", "750"]
    store.close()


def test_late_use_withdraws_an_alert(spark, scratch_dir):
    from loglens.sinks.keyvalue import SqliteFactory, read_key_value

    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    _append(_topic_rows(spark, [(i, "p1", f"2025-10-01 10:00:0{i}") for i in range(4)]), data, "game_topic")
    assert streams.run_item_burst_alerts(spark, data, out).count() == 2
    # A use at second 14 stretches both windows: the mean gap is no longer below a second.
    _append(_topic_rows(spark, [(4, "p1", "2025-10-01 10:00:14")]), data, "game_topic")
    assert streams.run_item_burst_alerts(spark, data, out).count() == 0
    store = SqliteFactory(os.path.join(out, "alerts.sqlite"))
    for batch_id in (0, 1):  # publishing the first batch again doesn't bring its alerts back
        streams.publish_alerts(spark, out, batch_id, store)
        assert read_key_value(spark, store).collect() == []


def test_alerts_are_published_on_a_cluster(spark, cluster_folder, scratch_dir):
    from loglens.sinks.keyvalue import SqliteKeyValue

    _append(_topic_rows(spark, [(i, "p1", f"2025-10-01 10:00:0{i}") for i in range(4)]), scratch_dir, "game_topic")
    assert streams.run_item_burst_alerts(spark, scratch_dir, f"{cluster_folder}/job").count() == 2
    store = SqliteKeyValue(os.path.join(scratch_dir, "shared/job/alerts.sqlite"))
    assert store.items() == [("p1_1759312815000", "750"), ("p1_1759312830000", "750")]
    store.close()


def test_replayed_alerts_are_read_back_on_a_cluster(spark, cluster_folder, scratch_dir):
    _append(_topic_rows(spark, [(i, "p1", f"2025-10-01 10:00:0{i}") for i in range(4)]), scratch_dir, "game_topic")
    entries = streams.run_alert_keys_after_replay(spark, scratch_dir)
    assert sorted(map(tuple, entries.collect())) == [("p1_1759312815000", "750"), ("p1_1759312830000", "750")]


def test_logins_users_and_top_urls_resume(spark, odd, scratch_dir):
    for table, job in (("game_log", streams.run_user_last_login), ("game_log", streams.run_stream_daily_active_users),
                       ("url_log", streams.run_hourly_top_urls_per_host)):
        data, out = (os.path.join(scratch_dir, job.__name__, d) for d in ("data", "out"))
        log = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
        first = log.where(F.col("line_no") % 2 == 0)
        _append(first, data, table)
        job(spark, data, out)
        _append(log.where(F.col("line_no") % 2 == 1).unionByName(first.limit(20)), data, table)
        assert normalise(job(spark, data, out).collect()) == normalise(job(spark, odd).collect())


def test_kafka_intake_is_capped_per_partition():
    options = streams.capped_options("broker:9092", ["a", "b"], partitions=6, batch_seconds=5)
    assert options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest",
                       "failOnDataLoss": "false", "maxOffsetsPerTrigger": "3000"}


def test_late_records_always_count(spark, scratch_dir):
    # Lines made up for the test; the second file arrives a day late.
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    site = "A" * 32
    for day, kind in (("02", 1), ("01", 1), ("01", 0), ("02", 0)):
        hour = "08" if kind else "09"
        spark.createDataFrame([(f"f{day}", kind, f"13000000001,202510{day}{hour}0000,{site},{kind}")],
                              "path STRING, line_no BIGINT, line STRING").coalesce(1).write.mode("append").parquet(
            os.path.join(data, "cell_log.parquet"))
        got = streams.run_stream_site_dwell(spark, data, out)
    assert [r.dwell for r in got.collect()] == [7200]


def test_topic_batches_resume_without_double_counting(spark, odd, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    records = spark.read.parquet(os.path.join(odd, "game_topic.parquet"))
    first = records.where(F.col("offset") % 2 == 0)
    _append(first, data, "game_topic")
    streams.run_topic_resume_word_count(spark, data, out_dir=out)
    # Second delivery: the remaining records plus redeliveries of the first.
    _append(records.where(F.col("offset") % 2 == 1).unionByName(first), data, "game_topic")
    resumed = streams.run_topic_resume_word_count(spark, data, out_dir=out)
    batch = agent.word_count(records.dropDuplicates(["topic", "kafka_partition", "offset"])
                             .where(F.col("value").isNotNull()), "value")
    assert normalise(resumed.collect()) == normalise(batch.collect())


def test_upsert_log_compaction_keeps_newest_versions(spark, scratch_dir):
    from pyspark.sql.types import StructType

    from loglens.streaming.sinks import UpsertLog

    schema = StructType.fromDDL("k STRING, v BIGINT")
    log = UpsertLog(os.path.join(scratch_dir, "log"), ["k"])
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write(spark.createDataFrame([("a", 2)], schema), 1)
    assert log.compact(spark, schema) == 1
    log.write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    want = {("a", 2), ("b", 5), ("c", 1)}
    assert {tuple(r) for r in log.read(spark, schema).collect()} == want
    assert log.compact(spark, schema) == 2
    log.write(spark.createDataFrame([("c", 7)], schema), 3)
    assert {tuple(r) for r in log.read(spark, schema).collect()} == {("a", 2), ("b", 5), ("c", 7)}


def test_upsert_log_compacts_by_itself_and_drops_what_it_replaced(spark, scratch_dir):
    from pyspark.sql.types import StructType

    from loglens.streaming.sinks import UpsertLog

    schema = StructType.fromDDL("k STRING, v BIGINT")
    root = os.path.join(scratch_dir, "log")
    UpsertLog(root, ["k"], compact_every=2).write(spark.createDataFrame([("z", 0)], schema), 0)
    log = UpsertLog(root, ["k"], compact_every=2)  # a restarted stream
    for n in range(1, 7):
        log.write(spark.createDataFrame([("a", n), (f"b{n}", n)], schema), n)
        log.write(spark.createDataFrame([("a", n), (f"b{n}", n)], schema), n)  # a replay
        got = {tuple(r) for r in log.read(spark, schema).collect()}
        assert got == {("z", 0), ("a", n), *((f"b{i}", i) for i in range(1, n + 1))}
    # Only folders that the first object wrote, and those of the last two compactions, are left.
    assert sorted(os.listdir(root)) == [f"batch_id={n}" for n in (0, 4, 5, 6)]
    assert sorted(os.listdir(f"{root}_base")) == ["batch_id=3", "batch_id=5"]


def test_state_partitions_apply_to_one_stream_only(spark, odd, scratch_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = streams.run_stream_site_dwell(spark, odd, os.path.join(scratch_dir, "s"), state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = os.path.join(scratch_dir, "s", "checkpoint", "state")
    assert sorted(d for d in os.listdir(os.path.join(state, "0")) if d.isdigit()) == ["0", "1", "2"]
    batch = cell.site_dwell(cell.cell_events(spark.read.parquet(os.path.join(odd, "cell_log.parquet"))))
    assert normalise(got.collect()) == normalise(batch.collect())


def test_topic_resume_reads_partitions_that_come_later(spark, scratch_dir):
    def add(*records):
        _append(spark.createDataFrame(records, "topic string, kafka_partition bigint, offset bigint"), scratch_dir, "chat_topic")

    def resume():
        return sorted(tuple(r) for r in streams.run_topic_resume_after_expiry(spark, scratch_dir, f"{scratch_dir}/out").collect())

    _append(spark.createDataFrame([("a", 0, 5), ("a", 2, 8)], "topic string, kafka_partition bigint, next_offset bigint"),
            scratch_dir, "chat_offsets")
    add(("a", 0, 4), ("a", 0, 5))
    assert resume() == [("a", 0, 5, 5, 0, 1, 6)]
    add(("a", 0, 6), ("a", 1, 3), ("a", 1, 4), ("a", 2, 7), ("a", 2, 8), ("b", 0, 0))
    assert resume() == [("a", 0, 5, 5, 0, 2, 7), ("a", 1, None, 3, 0, 2, 5), ("a", 2, 8, 8, 0, 1, 9), ("b", 0, None, 0, 0, 1, 1)]


def test_replayed_topic_records_are_capped_per_partition_and_batch(spark, scratch_dir):
    # Chat records made up for the test: one file with far more of them than a batch may take.
    data, out = f"{scratch_dir}/data", f"{scratch_dir}/out"
    records = [("gamelog", p, 70 + i, f"w{i}") for p, n in ((0, 95), (1, 30), (2, 3)) for i in range(n)]
    _append(spark.createDataFrame(records + records[:9], "topic string, kafka_partition int, offset bigint, value string"), data, "game_topic")
    began = time.monotonic()
    counts = streams.run_topic_resume_word_count(spark, data, out_dir=out, batch_seconds=1, per_second=20)
    assert time.monotonic() - began > 3  # the fullest partition takes five batches
    assert sum(r.n for r in counts.collect()) == len(records)
    batches = spark.read.parquet(f"{out}/output").groupBy("batch_id").agg(F.sum("n").alias("n")).collect()
    assert len(batches) == 5 and max(r.n for r in batches) <= 3 * 20
    taken = spark.read.parquet(f"{out}/slices").groupBy(F.input_file_name(), "kafka_partition").count().collect()
    assert max(r["count"] for r in taken) == 20 and sum(r["count"] for r in taken) == len(records)


def test_capped_word_counts_keep_no_more_state_partitions_than_cores(spark, scratch_dir):
    _append(_topic_rows(spark, [(0, "p1", "2025-10-01 10:00:00")]), scratch_dir, "game_topic")
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) > spark.sparkContext.defaultParallelism
    streams.run_topic_resume_word_count(spark, scratch_dir, out_dir=f"{scratch_dir}/out", batch_seconds=1)
    assert _state_partitions(f"{scratch_dir}/out") == spark.sparkContext.defaultParallelism


def test_capped_restarts_keep_no_more_state_partitions_than_cores(spark, scratch_dir):
    _append(spark.createDataFrame([("a", 0, 4)], "topic string, kafka_partition bigint, offset bigint"), scratch_dir, "chat_topic")
    _append(spark.createDataFrame([("a", 0, 2)], "topic string, kafka_partition bigint, next_offset bigint"), scratch_dir, "chat_offsets")
    got = streams.run_topic_resume_after_expiry(spark, scratch_dir, f"{scratch_dir}/out", batch_seconds=1)
    assert [tuple(r) for r in got.collect()] == [("a", 0, 2, 4, 2, 1, 5)]
    assert _state_partitions(f"{scratch_dir}/out") == spark.sparkContext.defaultParallelism


def _state_partitions(out):
    return sum(name.isdigit() for name in os.listdir(f"{out}/checkpoint/state/0"))
