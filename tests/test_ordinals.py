"""Exact positions and positional pairing."""

from __future__ import annotations

import pytest

from loglens.operators.ordinals import with_position, zip_by_position


def test_positions_are_exact_and_dense(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS k").repartition(13)
    got = {r.k: r.pos for r in with_position(df, ["k"]).collect()}
    assert sorted(got.values()) == list(range(5000))
    assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(got)


def test_zip_pairs_rows_in_order(spark):
    # Words and numbers made up for the test.
    words = spark.createDataFrame([(4, "birch"), (9, "cedar"), (7, "maple")], "i INT, word STRING")
    nums = spark.createDataFrame([(231, 1), (100, 8), (230, 5)], "j INT, n INT")
    got = [(r.word, r.n) for r in zip_by_position(words, nums, ["i"], ["j"]).collect()]
    assert got == [("birch", 8), ("maple", 5), ("cedar", 1)]


def test_zip_rejects_unequal_lengths(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "i INT")
    b = spark.createDataFrame([(1,), (2,)], "i INT")
    with pytest.raises(ValueError):
        zip_by_position(a, b, ["i"], ["i"])


def test_load_report_equals_sql(spark):
    import os

    import duckdb

    from loglens.plans import load

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as db:
        for table in ("load_labels", "load_values"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        want = db.execute(f"SELECT label_no, site, value_no, mbits FROM ({load.LOAD_REPORT_SQL}) ORDER BY 1").fetchall()
    got = load.run_load_report(spark, folder).select("label_no", "site", "value_no", "mbits").orderBy("label_no")
    assert list(map(tuple, got.collect())) == want
