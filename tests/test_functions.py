"""Column functions on hand-built rows: tokens, hosts, addresses, times."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from loglens.functions.net import ipv4_number, url_host
from loglens.functions.text import decode_utf8, tokens
from loglens.functions.times import parse_cn_weekday, parse_iso, parse_packed, utc_day


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_tokens(spark):
    assert one(spark, tokens, " a  b  ") == ["", "a", "", "b"]
    assert one(spark, tokens, "") == [""]
    assert one(spark, tokens, "   ") == []
    assert one(spark, tokens, "Spark\tspark 中文 😀") == ["Spark\tspark", "中文", "😀"]


def test_url_hosts(spark):
    # Hosts and addresses here are made up for the test.
    assert one(spark, url_host, "http://A.Ex.com:80/x") == "A.Ex.com"
    assert one(spark, url_host, "http://a_b.ex.com/x") == "a_b.ex.com"
    assert one(spark, url_host, "http://a.ex.com/x y") == "a.ex.com"
    assert one(spark, url_host, "https://guest@b.ex.com:8443/p?q=1#f") == "b.ex.com"
    assert one(spark, url_host, "http://[2001:db8::1]:8080/x") == "[2001:db8::1]"
    assert one(spark, url_host, "a.ex.com/x") is None
    assert one(spark, url_host, "http:/ / a.ex.com/x") is None
    assert one(spark, url_host, "") is None
    for no_host in ("http://guest@/x", "http://u:p@/x", "http://guest@:80/x"):
        assert one(spark, url_host, no_host) is None, no_host


def test_ipv4_numbers(spark):
    # Addresses here are made up for the test.
    assert one(spark, ipv4_number, "81.12.200.7") == 1359792135
    assert one(spark, ipv4_number, "0.0.0.0") == 0
    assert one(spark, ipv4_number, "255.255.255.255") == 4294967295
    for bad in ("1.2.3", "1.2.3.256", "-", "::1", " 1.2.3.4", "1.2.3.4.5", "1.2.3.0004"):
        assert one(spark, ipv4_number, bad) is None, bad
    assert one(spark, ipv4_number, "1.2.3.4\n") is None and one(spark, ipv4_number, None) is None
    octets = [f"{n:0{width}}" for width in (1, 2, 3) for n in range(10 ** width)]
    got = spark.createDataFrame([(o,) for o in octets], "o string").select(
        "o", ipv4_number(F.concat(F.lit("1."), "o", F.lit(".0."), "o")).alias("n")).collect()
    assert {r.o: r.n for r in got} == {o: 2 ** 24 + int(o) * 65537 if int(o) < 256 else None for o in octets}


def test_an_address_is_matched_once(spark):
    plan = spark.createDataFrame([], "v string").select(ipv4_number(F.col("v")).alias("n"))._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") + plan.count("regexp") == 1


def test_times(spark):
    assert one(spark, parse_cn_weekday, "2024年3月5日,星期二,07:09:11") == datetime.datetime(2024, 3, 5, 7, 9, 11)
    assert one(spark, parse_cn_weekday, "2025年10月05日,星期日,13:53:16") == datetime.datetime(2025, 10, 5, 13, 53, 16)
    assert one(spark, parse_cn_weekday, "2025-10-05 13:53:16") is None
    assert one(spark, parse_cn_weekday, "2025年2月30日,星期日,13:53:16") is None
    assert one(spark, parse_packed, "20251001104618") == datetime.datetime(2025, 10, 1, 10, 46, 18)
    assert one(spark, parse_packed, "20251001104660") is None
    assert one(spark, parse_packed, "20250229000000") is None
    assert one(spark, parse_packed, "2025100110461") is None
    assert one(spark, parse_iso, "2025-10-01 24:00:00") is None
    assert one(spark, lambda c: utc_day(parse_iso(c)), "2025-10-02 00:00:00") == datetime.date(2025, 10, 2)


def test_utf8_decoding(spark):
    # Made-up bytes: valid text, a stray continuation byte and a cut sequence.
    raw = b"ab\xffc\xe4\xb8"
    got = one(spark, decode_utf8, bytearray(raw), "v BINARY")
    assert got == raw.decode("utf-8", "replace")


def test_tokens_match_plain_splitting(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    def expected(line):
        stripped = line.rstrip(" ")
        if line != "" and stripped == "":
            return []
        return stripped.split(" ")

    alphabet = st.sampled_from([" ", " ", "a", "B", "\t", "中", "😀", ",", "é"])

    @settings(max_examples=20, deadline=None)
    @given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=8))
    def check(lines):
        df = spark.createDataFrame([(s,) for s in lines], "v STRING")
        got = [r.t for r in df.select(tokens(F.col("v")).alias("t")).collect()]
        assert got == [expected(s) for s in lines]

    check()
