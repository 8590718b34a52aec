"""Player reports and streams on hand-made game lines, and the history of cell events."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from loglens.plans import cell, history, players
from loglens.plans.game import game_events
from loglens.sources.tables import read_lines
from loglens.streaming import activity
from tests.compare import normalise

NOON = datetime.datetime(2025, 10, 5, 12)


def at(seconds: int) -> datetime.datetime:
    return NOON + datetime.timedelta(seconds=seconds)


def game_lines(spark, rows, path="day1/game.log"):
    """Made-up game log lines of (kind, seconds after noon, user)."""
    text = [(path, i, f"{kind}|{at(s):%Y年%m月%d日,星期日,%H:%M:%S}|1.2.3.4|{user}|role|1|1|") for i, (kind, s, user) in enumerate(rows)]
    return spark.createDataFrame(text, "path string, line_no bigint, line string")


def test_signup_funnel_takes_steps_in_order_and_in_time(spark):
    day = 24 * 3600
    rows = [(1, 0, "a"), (2, 0, "a"), (4, day - 1, "a"),          # all steps, the last one just in time
            (1, 0, "b"), (4, 5, "b"), (2, 9, "b"),                # an upgrade before the login doesn't count
            (1, 0, "c"), (2, day, "c"), (4, day, "c"),            # too late
            (1, 0, "d"), (1, 0, "d"), (2, 8, "d"), (2, 9, "d"), (4, 8, "d"), (2, 1, "D")]
    got = players.signup_funnel(game_events(game_lines(spark, rows))).collect()
    assert [tuple(r) for r in got] == [(NOON.date(), 5, 4, 3)]


def test_return_scores_ignore_what_comes_later(spark, sf001):
    events = game_events(read_lines(spark, sf001, "game_log"))
    scored = players.player_return_scores(events).collect()
    past = players.player_return_scores(events.where("ts < '2025-10-24'")).collect()
    assert {r.user: r.score for r in scored} == {r.user: r.score for r in past}
    assert all(0 <= r.score <= 1 for r in scored) and not any(r.returned for r in past)
    share = sum(r.returned for r in scored) / len(scored)
    error = sum((r.score - r.returned) ** 2 for r in scored) / len(scored)
    assert error < 0.6 * share * (1 - share)


def test_return_scores_with_few_lines(spark):
    few = game_events(game_lines(spark, [(2, 0, "a"), (3, 60, "a"), (1, 0, "b")]))
    got = players.player_return_scores(few, "2025-10-06 00:00:00").collect()
    assert sorted((r.user, r.score, r.returned) for r in got) == [("a", 0.5, False), ("b", 0.5, False)]
    assert players.player_return_scores(few.where("false")).count() == 0


def test_late_lines_withdraw_silences(spark, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")

    def play(*rows, file):
        game_lines(spark, rows, file).write.mode("append").parquet(f"{data}/game_log.parquet")
        return sorted(tuple(r) for r in activity.run_silent_players(spark, data, out).collect())

    assert play((2, 0, "a"), (2, 0, "b"), (2, 1800, "c"), file="1") == []
    # The clock passes a's and b's last lines; neither has come back.
    assert play((2, 1801, "c"), file="2") == [("a", at(0), None), ("b", at(0), None)]
    assert play((2, 5000, "a"), (2, 1800, "b"), file="3") == [("a", at(0), at(5000)), ("b", at(1800), None), ("c", at(1801), None)]
    # Late lines: b logged out, and a was there in between.
    assert play((3, 1800, "b"), (2, 1700, "a"), file="4") == [("a", at(1700), at(5000)), ("c", at(1801), None)]


def test_clicks_meet_requests_in_any_order(spark, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    # Addresses and hosts made up for the test.
    click = lambda s, host, ip: f"{at(s):%Y%m%d%H%M%S}\thttp://{host}/x\t{ip}\t200"
    request = lambda s, host, ip: f"{at(s):%Y-%m-%d %H:%M:%S}|{ip}|{host}|/x|200|5|agent"

    def arrive(table, path, *lines):
        spark.createDataFrame([(path, i, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string").write.mode(
            "append").parquet(f"{data}/{table}.parquet")

    def landed():
        return {(r.path, r.line_no): r.landed_ts for r in activity.run_click_landings(spark, data, out).collect()}

    arrive("access_log", "r1", request(60, "A.example", "1.1.1.1"), request(100, "b.example", "2.2.2.2"))
    arrive("url_log", "c1", click(0, "a.Example", "1.1.1.1"), click(0, "a.example", "3.3.3.3"), click(39, "b.example", "2.2.2.2"),
           click(0, "a.example", "no address"))
    assert landed() == {("c1", 0): at(60), ("c1", 1): None, ("c1", 2): None}
    arrive("access_log", "r2", request(5, "a.example", "1.1.1.1"), request(0, "a.example", "3.3.3.3"), request(38, "b.example", "2.2.2.2"))
    arrive("url_log", "c2", click(40, "b.example", " 2.2.2.2 "))
    assert landed() == {("c1", 0): at(5), ("c1", 1): at(0), ("c1", 2): None, ("c2", 0): at(100)}


def test_history_is_the_same_in_any_order_of_deliveries(spark, odd, scratch_dir):
    parsed = cell.parse_cell_lines(read_lines(spark, odd, "cell_log")).withColumn("d", cell.file_day(F.col("path")))
    days = [datetime.date(2025, 10, n) for n in (3, 4, 5, 9)]
    few = parsed.where(F.col("d").isin(days)).cache()

    def load(name, order):
        for day in order:
            history.load_delivery(few.where(F.col("d") == day), day, f"{scratch_dir}/{name}")
        return normalise(history.read_history(spark, f"{scratch_dir}/{name}/history").collect())

    def files(name):
        return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
                for folder, _, names in os.walk(f"{scratch_dir}/{name}/history/") for f in names if "part-" in f}

    forward = load("a", days)
    before = files("a")
    assert load("a", days[2:3]) == forward and files("a") == before  # loading again writes nothing
    assert load("b", [days[3], days[1], days[0], days[2]]) == forward
    before = files("b")
    one = few.where(F.col("d") == days[0]).limit(1).withColumns({"valid": F.lit(True), "ts": F.lit(at(0)), "phone": F.lit("new")})
    history.load_delivery(one, days[1], f"{scratch_dir}/b")
    assert {p for p in before if p not in files("b")} == {p for p in before if "day=2025-10-05" in p}
    rejects = spark.read.parquet(f"{scratch_dir}/a/quarantine")
    assert rejects.count() == cell.distinct_lines(few.where("NOT valid")).count() > 0
