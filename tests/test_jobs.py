"""Job semantics on small hand-built tables, including the odd rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from loglens.operators.components import connected_components
from loglens.operators.sequence import with_next
from loglens.plans import cell, game, geoip, topic


def lines(spark, rows, path="logs/20251001/a.log"):
    return spark.createDataFrame([(path, i + 1, r) for i, r in enumerate(rows)],
                                 "path STRING, line_no BIGINT, line STRING")


# Phone numbers and site ids below are made up for the tests.
S1 = "A" * 32
S2 = "B" * 32
S3 = "C" * 32


def test_dwell_balance_and_ranking(spark):
    log = lines(spark, [
        f"13000000001,20251001085900,{S1},1", f"13000000001,20251001090100,{S1},0",
        f"13000000001,20251001091000,{S2},1", f"13000000001,20251001094000,{S2},0",
        f"13000000001,20251001100000,{S3},1",                     # enter without leave
        f"13000000001 , 20251001091000,{S2.lower()},1",          # repeat of an event, other case
        f"13000000001,20251001091000,{S2},1,",                   # trailing comma, same event
        "13000000001,2025-10-01 09:10:00,{S2},1",                # ISO time: rejected
        "",
    ])
    dwell = {(r.site): r for r in cell.site_dwell(cell.cell_events(log)).collect()}
    assert dwell[S1].dwell == 120 and dwell[S2].dwell == 1800
    assert dwell[S3].balanced is False and dwell[S3].dwell is None
    top = cell.top_sites_per_phone(cell.site_dwell(cell.cell_events(log))).collect()
    assert [(r.site, r.rank) for r in sorted(top, key=lambda r: r.rank)] == [(S2, 1), (S1, 2)]
    assert cell.cell_rejects(log).count() == 2


def test_unlisted_site_never_ranks(spark):
    log = lines(spark, [
        f"13000000001,20251001080000,{S1},1", f"13000000001,20251001090000,{S1},0",
        f"13000000001,20251001100000,{S3},1", f"13000000001,20251001200000,{S3},0",
    ])
    sites = lines(spark, [f"{S1},116.3,40.0,6", f"{S1},1.0,2.0,6", f"{S2}, 117.0, 41.0"], "loc.txt")
    ranked = cell.top_sites_with_coords(cell.site_dwell(cell.cell_events(log)),
                                        cell.cell_sites(sites)).collect()
    assert [(r.site, r.lon, r.lat, r.rank) for r in ranked] == [(S1, 116.3, 40.0, 1)]


def test_visits_pair_leave_before_enter_at_same_second(spark):
    events = lines(spark, [
        f"13000000001,20251001235900,{S1},1", f"13000000001,20251002000100,{S1},0",
        f"13000000001,20251002000100,{S1},1", f"13000000001,20251002001000,{S1},0",
        f"13000000001,20251002003000,{S1},0",
    ])
    visits = sorted(cell.site_visits(cell.cell_events(events)).collect(), key=lambda r: r.enter_ts)
    assert [v.seconds for v in visits] == [120, 540]


def test_next_in_sequence_matches_plain_lead(spark):
    rows = [("k1" if i % 3 else "k2", i * 977) for i in range(300)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT")
    got = with_next(df, ["k"], ["t"], (F.col("t") / 5000).cast("bigint"), ["t"]).collect()
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    want = {(k, t): (ts[i + 1] if i + 1 < len(ts) else None)
            for k, ts in by_key.items() for i, t in enumerate(sorted(ts))}
    assert {(r.k, r.t): (r.next.t if r.next else None) for r in got} == want


def test_retention_counts_lines_not_users(spark):
    # Account names are made up for the test.
    log = lines(spark, [
        "1|2025年10月1日,星期三,10:00:00|1.1.1.1|alice|",
        "1|2025年10月1日,星期三,11:00:00|1.1.1.1|alice|",
        "1|2025年10月1日,星期三,12:00:00|1.1.1.1|bob|",
        "2|2025年10月2日,星期四,00:00:00|1.1.1.1|alice|",
        "2|2025年10月2日,星期四,09:00:00|1.1.1.1|alice|",
        "3|2025年10月2日,星期四,10:00:00|1.1.1.1|bob|",
        " 2|2025-10-02 10:00:00|1.1.1.1|bob|",
    ])
    kpis = {r.day: r for r in game.game_daily_kpis(game.game_events(log)).collect()}
    day1, day2 = datetime.date(2025, 10, 1), datetime.date(2025, 10, 2)
    assert (kpis[day1].dnu, kpis[day1].dau, kpis[day1].cohort, kpis[day1].rate) == (3, 2, 0, None)
    assert (kpis[day2].dnu, kpis[day2].dau, kpis[day2].cohort, kpis[day2].retained) == (0, 1, 3, 2)
    assert game.game_rejects(log).count() == 1


def test_overlapping_rules_fail(spark):
    bad = lines(spark, ["a|b|100|200|x|y|P1|z", "a|b|150|300|x|y|P2|z"], "ip.txt")
    with pytest.raises(Exception, match="overlapping"):
        geoip.ip_rules(bad).collect()


def test_range_gaps(spark):
    rules = lines(spark, ["a|b|5|9|x|y|P|z", "a|b|10|20|x|y|P|z", "a|b|100|4294967295|x|y||z"])
    gaps = sorted(tuple(r) for r in geoip.range_gaps(geoip.ip_rules(rules)).collect())
    assert gaps == [(0, 4, 5), (21, 99, 79)]


def test_burst_scores(spark):
    base = datetime.datetime(2025, 10, 1, 0, 0, 0)

    def uses(user, seconds):
        return [(user, base + datetime.timedelta(seconds=s)) for s in seconds]

    # Player names are made up for the test.
    df = spark.createDataFrame(uses("p1", [1, 2, 3, 4]) + uses("p2", [1, 2, 3, 5])
                               + uses("p3", [1, 1, 1]), "user STRING, ts TIMESTAMP")
    flagged = topic.bursts(topic.window_stats(df)).collect()
    assert {(r.user, r.gap_ms) for r in flagged} == {("p1", 750)}


def test_heavy_hitters_bounds(spark):
    from loglens.plans import clicks

    values = ["hot"] * 500 + ["warm"] * 120 + [f"cold{i}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "url STRING").repartition(4)
    est = {r.url: r.hits_est for r in clicks.approx_top_urls(df, 0.03, tracked=1000).collect()}
    n = len(values)
    assert set(est) == {"hot", "warm"}
    assert abs(est["hot"] - 500) <= n / 101 and abs(est["warm"] - 120) <= n / 101


def test_components_match_union_find(spark):
    # Phone ids and slots are made up for the test.
    pairs = [("p1", "s1"), ("p2", "s1"), ("p2", "s2"), ("p3", "s2"), ("p4", "s3"),
             ("p5", "s4"), ("p6", "s4"), ("p7", "s5"), ("p3", "s6"), ("p8", "s6")]
    df = spark.createDataFrame(pairs, "phone STRING, slot STRING")
    got = {r.phone: (r.component, r.size) for r in
           connected_components(df, "phone", "slot").collect()}
    assert got["p8"] == ("p1", 4) and got["p1"] == ("p1", 4)
    assert got["p4"] == ("p4", 1) and got["p6"] == ("p5", 2) and got["p7"] == ("p7", 1)


def test_golden_dwell_two_phones_three_sites(spark):
    # Two phones visiting three sites on one day, made up for the test.
    visits = {
        ("13000000001", S1): [("0630", "0705")],
        ("13000000001", S2): [("0710", "1140")],
        ("13000000001", S3): [("1200", "1245"), ("1300", "1530")],
        ("13000000002", S1): [("0915", "0950"), ("2000", "2310")],
        ("13000000002", S2): [("1000", "1020")],
        ("13000000002", S3): [("1030", "1945")],
    }
    rows = []
    for (phone, site), spans in visits.items():
        for enter, leave in spans:
            rows.append(f"{phone},20251014{enter}00,{site},1")
            rows.append(f"{phone},20251014{leave}00,{site},0")
    dwell = cell.site_dwell(cell.cell_events(lines(spark, rows)))
    got = {(r.phone[-1], r.site[0]): r.dwell for r in dwell.collect()}
    assert got == {("1", "A"): 2100, ("1", "B"): 16200, ("1", "C"): 11700,
                   ("2", "A"): 13500, ("2", "B"): 1200, ("2", "C"): 33300}
    top = cell.top_sites_per_phone(dwell).collect()
    assert sorted((r.phone[-1], r.site[0], r.rank) for r in top) == [
        ("1", "B", 1), ("1", "C", 2), ("2", "A", 2), ("2", "C", 1)]
    packed = cell.site_dwell(cell.cell_events(lines(spark, rows)), basis="packed")
    got = {(r.phone[-1], r.site[0]): r.dwell for r in packed.collect()}
    assert got == {("1", "A"): 7500, ("1", "B"): 43000, ("1", "C"): 27500,
                   ("2", "A"): 34500, ("2", "B"): 2000, ("2", "C"): 91500}


def test_url_ties_keep_smallest_urls(spark):
    from loglens.plans import clicks

    # Four URLs of one host with equal hits, made up for the test.
    log = lines(spark, [f"20251001000000\thttp://h.ex/{c}\t1.1.1.1\t200" for c in "dcba"])
    top = clicks.top_urls_per_host(clicks.url_hits(clicks.clicks(log))).collect()
    assert sorted((r.rank, r.url) for r in top) == [
        (1, "http://h.ex/a"), (2, "http://h.ex/b"), (3, "http://h.ex/c")]


def test_midnight_event_belongs_to_the_day_it_starts(spark):
    log = lines(spark, ["2|2025年10月2日,星期四,00:00:00|1.1.1.1|alice|"])
    row = game.with_day_bounds(game.game_events(log), 0).first()
    assert row.day_start == datetime.datetime(2025, 10, 2) and row.day_end == datetime.datetime(2025, 10, 3)
    shifted = game.with_day_bounds(game.game_events(log), -1).first()
    assert shifted.day_start == datetime.datetime(2025, 10, 1)


def test_components_on_a_long_chain(spark):
    # A chain of 300 nodes where each slot links two neighbours, numbered so the
    # smallest node sits in the middle; plus isolated pairs.  Made up for the test.
    order = list(range(150, 300)) + list(range(0, 150))
    names = [f"n{i:04d}" for i in order]
    pairs = []
    for i in range(len(names) - 1):
        pairs += [(names[i], f"s{i}"), (names[i + 1], f"s{i}")]
    pairs += [("x1", "t1"), ("x2", "t1"), ("y1", "t2")]
    df = spark.createDataFrame(pairs, "phone STRING, slot STRING")
    got = {r.phone: (r.component, r.size) for r in connected_components(df, "phone", "slot").collect()}
    assert all(got[n] == ("n0000", 300) for n in names)
    assert got["x2"] == ("x1", 2) and got["y1"] == ("y1", 1)


def test_sort_rows_by_score_then_age(spark):
    from loglens.operators.ranking import sort_rows

    # Names, scores and ages made up for the test.
    people = spark.createDataFrame([("kim", 71, 41), ("lou", 71, 19), ("mia", 64, 33), ("ned", 88, 27),
                                    ("oto", 71, 35)], "name STRING, score INT, age INT")
    ranked = [r.name for r in sort_rows(people, [("score", "desc"), ("age", "desc")]).collect()]
    assert ranked == ["ned", "kim", "oto", "lou", "mia"]
    by_age = [r.name for r in sort_rows(people, [("age", "desc")]).collect()]
    assert by_age == ["kim", "oto", "mia", "ned", "lou"]


def test_staging_without_rejects_or_rows(spark, scratch_dir):
    import os

    clean = lines(spark, [f"13000000001,20251001080000,{S1},1", f"13000000001,20251001090000,{S1},0"])
    events, rejects = cell.parse_cell_log_staged(clean)
    assert events.count() == 2 and rejects.count() == 0
    empty = spark.createDataFrame([], "path STRING, line_no BIGINT, line STRING")
    events, rejects = cell.parse_cell_log_staged(empty)
    assert events.count() == 0 and rejects.count() == 0
