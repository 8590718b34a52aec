"""Side outputs: database appends, key-value exports, text round trips."""

from __future__ import annotations

import datetime
import os
import sqlite3
import uuid

import pytest
from pyspark.sql import functions as F
from loglens.plans import geoip, shop, topic
from loglens.sinks.files import write_delimited
from loglens.sinks.keyvalue import SqliteFactory, SqliteKeyValue, read_key_value, write_key_value
from loglens.sources.tables import scan_text
from loglens.streaming import jobs as streams


def test_province_hits_appended_with_load_date(spark, odd, scratch_dir):
    url = "jdbc:derby:memory:hits_test;create=true"
    day = datetime.date(2025, 10, 31)
    counts = geoip.run_province_hits_to_db(spark, odd, os.path.join(scratch_dir, "out"),
                                           url=url, load_date=day)
    stored = spark.read.jdbc(url, "province_hits", properties={})
    assert stored.count() == counts.count()
    assert {r.create_time for r in stored.collect()} == {day}
    assert (sorted((r.location, r["count"]) for r in stored.collect() if r.location)
            == sorted((r.province, r.hits) for r in counts.collect() if r.province))


def test_price_docs_exported_to_store(spark, odd, scratch_dir):
    docs = shop.run_price_docs_to_kv(spark, odd, out_dir=scratch_dir)
    store = SqliteKeyValue(os.path.join(scratch_dir, "kv.sqlite"))
    assert dict(store.items()) == {r.doc_id: r.title for r in docs.collect()}
    store.close()


def test_price_docs_are_exported_on_a_cluster(spark, cluster_folder, scratch_dir):
    docs = [("a", "first", 35.99), ("b", None, 35.99), ("c", "near", 35.990001), ("d", "none", None)]
    spark.createDataFrame(docs, "doc_id string, title string, price double").write.parquet(f"{scratch_dir}/shop_docs.parquet")
    want = {"a": "first", "b": None}
    assert dict(shop.run_price_docs_to_kv(spark, scratch_dir, out_dir=f"{cluster_folder}/job").collect()) == want
    store = SqliteKeyValue(os.path.join(scratch_dir, "shared/job/kv.sqlite"))
    assert dict(store.items()) == want
    store.close()


def test_each_file_of_a_store_has_one_writer(spark, scratch_dir):
    class Noted(SqliteFactory):
        """Keeps, for every task, the SQLite files that it holds when it has written."""

        def __call__(self):
            client = super().__call__()
            close = client.close

            def noted():
                held = {os.readlink(f"/proc/self/fd/{n}") for n in os.listdir("/proc/self/fd") if os.path.exists(f"/proc/self/fd/{n}")}
                with open(f"{scratch_dir}/task-{uuid.uuid4().hex}", "w") as notes:
                    notes.writelines(f"{name}\n" for name in held if name.startswith(scratch_dir) and name.endswith("sqlite"))
                close()

            client.close = noted
            return client

    factory = Noted(os.path.join(scratch_dir, "kv.sqlite"))
    rows = spark.range(0, 300, numPartitions=8).select(F.concat(F.lit("é"), "id").alias("k"), "id", (F.col("id") % 3 > 0).alias("stays"))
    write_key_value(rows, "k", "id", factory)
    held = [line for name in os.listdir(scratch_dir) if name.startswith("task-") for line in open(f"{scratch_dir}/{name}")]
    assert len(held) == len(set(held)) > 1
    write_key_value(rows, "k", "id", factory, present="stays")
    want = {f"é{i}": str(i) for i in range(300) if i % 3}
    assert {r.key: r.value for r in read_key_value(spark, factory).collect()} == want
    store = factory()
    assert dict(store.items()) == want and store.get("é1") == "1" and store.get("é3") is None


def test_a_store_in_a_single_file_stays_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "kv.sqlite")
    with sqlite3.connect(path) as file:
        file.execute("CREATE TABLE kv (k TEXT PRIMARY KEY, v TEXT)")
        file.execute("INSERT INTO kv VALUES ('a', 'old'), ('b', 'kept')")
    file.close()
    write_key_value(spark.createDataFrame([("a", "new"), ("c", None)], "k string, v string"), "k", "v", SqliteFactory(path))
    assert SqliteKeyValue(path).items() == [("a", "new"), ("b", "kept"), ("c", None)]


def test_alerts_published_once_per_key(spark, sf001, scratch_dir):
    flagged = streams.run_item_burst_alerts(spark, sf001, scratch_dir)
    store = SqliteKeyValue(os.path.join(scratch_dir, "alerts.sqlite"))
    keys = dict(store.items())
    store.close()
    want = {f"{r.user}_{int(r.window_end.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)}":
            str(r.gap_ms) for r in flagged.collect()}
    assert want and keys == want
    # A second run over the same records with a fresh checkpoint rewrites the same entries.
    again = streams.run_item_burst_alerts(spark, sf001, os.path.join(scratch_dir, "again"))
    assert again.count() == flagged.count()


def test_delimited_text_keeps_positions_of_nulls(spark, scratch_dir):
    df = spark.createDataFrame([("a", None, 3), ("b", "x", None)], "k STRING, v STRING, n INT")
    write_delimited(df, os.path.join(scratch_dir, "t"), ",")
    back = scan_text(spark, os.path.join(scratch_dir, "t"))
    assert sorted(r.line for r in back.collect()) == ["a,,3", "b,x,"]


def test_window_times_sorted_and_complete(spark, odd):
    uses = topic.parse_item_uses(spark.read.parquet(os.path.join(odd, "game_topic.parquet")))
    groups = topic.window_times(uses).collect()
    assert all(list(g.times) == sorted(g.times) for g in groups)
    assert sum(len(g.times) for g in groups) == 2 * uses.count()
    assert uses.where(F.col("ts").isNull()).count() == 0


@pytest.mark.parametrize("table,parse,rejects", [
    ("access_log", geoip.parse_access_log_staged, geoip.access_rejects),
    ("ip_rules", geoip.parse_ip_rules_staged, geoip.rule_rejects),
])
def test_quarantine_readers_agree_with_staged_quarantine(spark, odd, table, parse, rejects):
    from loglens.sources.tables import read_lines

    lines = read_lines(spark, odd, table)
    _, staged = parse(lines)
    assert sorted(staged.collect()) == sorted(rejects(lines).collect())


def test_url_quarantine(spark, odd):
    from loglens.plans import clicks
    from loglens.sources.tables import read_lines

    lines = read_lines(spark, odd, "url_log")
    _, staged = clicks.parse_url_log_staged(lines)
    direct = clicks.url_rejects(lines).collect()
    assert sorted(staged.collect()) == sorted(direct) and len(direct) > 0
