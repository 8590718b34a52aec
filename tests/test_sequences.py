"""Running values and as-of joins against plain versions, with rows spread over many pieces."""

from __future__ import annotations

import collections
import datetime
import ipaddress
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.functions.times import floor_div
from loglens.operators.sequence import with_nearest, with_next, with_running
from loglens.plans import movement, traffic

START = datetime.datetime(2025, 10, 1)


def at(seconds: int) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


@pytest.mark.parametrize("pieces", [True, False])
@pytest.mark.parametrize("aggregate, plain", [(F.sum, sum), (F.max, max), (F.min, min)])
def test_running_values(spark, aggregate, plain, pieces):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(60), rng.randrange(-9, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    got = with_running(df, ["k"], [F.asc("t")], floor_div(F.col("t"), 7) if pieces else None, aggregate, F.col("v"), "r").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.r == plain(v for k, t, v in rows if k == r.k and t <= r.t)


def test_next_rows_with_ties_copies_and_nulls(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice([*range(25), None]), rng.choice([1, 2, None])) for _ in range(300)] + [("c", 3, None)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    got = with_next(df, ["k"], ["t"], floor_div(F.col("t"), 7), ["v", "t"]).collect()
    for key in "abc":
        own = sorted((r for r in rows if r[0] == key and r[1] is not None), key=lambda r: r[1])
        found = [r for r in got if r.k == key]
        assert collections.Counter((r.k, r.t, r.v) for r in found) == collections.Counter(own)
        # Each row follows exactly one other, apart from one of the earliest.
        left_over = collections.Counter(own) - collections.Counter((key, r.next.t, r.next.v) for r in found if r.next)
        assert [(n, r[1]) for r, n in left_over.items()] == [(1, own[0][1])]
        assert sorted((r.t, r.next.t) for r in found if r.next) == [(a[1], b[1]) for a, b in zip(own, own[1:])]
    assert {r.k for r in got} == {"a", "b", "c"}


@pytest.mark.parametrize("after", [False, True])
def test_nearest_row_in_time(spark, after):
    rng = random.Random(2)
    times = lambda n: [(rng.choice(["a", "b", "c", None]), at(rng.randrange(0, 40_000, 50)), i) for i in range(n)]
    left, right = times(200), [r for r in times(60) if r[0] != "c"]
    schema = "k string, ts timestamp, n int"
    got = with_nearest(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema).withColumnRenamed("n", "m"),
                       ["k"], "ts", ["m"], after=after, bucket_s=1000).collect()
    assert sorted(r.n for r in got) == list(range(200))
    for r in got:
        fits = [t for k, t, _ in right if k is not None and k == r.k and (t >= r.ts if after else t <= r.ts)]
        want = (min if after else max)(fits, default=None)
        assert (r.nearest and r.nearest.ts) == want
        assert want is None or (r.k, want, r.nearest.m) in right


def test_blocks_are_the_fewest_that_cover_each_province(spark):
    rng = random.Random(3)
    edges = sorted(rng.sample(range(2 ** 32), 120)) + [2 ** 32]
    ranges = [(0, edges[0] - 1, "a")] + [(a, b - 1, rng.choice(["a", "b", None])) for a, b in zip(edges, edges[1:]) if rng.random() < 0.8]
    blocks = traffic.province_ip_blocks(spark.createDataFrame(ranges, "ip_start bigint, ip_end bigint, province string").repartition(4)).collect()
    for province in "ab":
        want = ipaddress.collapse_addresses(
            net for a, b, p in ranges if p == province
            for net in ipaddress.summarize_address_range(ipaddress.IPv4Address(a), ipaddress.IPv4Address(b)))
        assert sorted((r.ip_start, r.cidr, r.addresses) for r in blocks if r.province == province) == sorted(
            (int(n.network_address), str(n), n.num_addresses) for n in want)
    everything = spark.createDataFrame([(0, 99, "a"), (100, 2 ** 32 - 1, "a")], "ip_start bigint, ip_end bigint, province string")
    assert [tuple(r) for r in traffic.province_ip_blocks(everything).collect()] == [("a", "0.0.0.0/0", 0, 2 ** 32)]


def test_site_scores_solve_the_rank_equations(spark):
    # A chain into a dead end, a pair that only knows itself, and an uneven hub, made up for the test.
    moves = [("a", "b", 3), ("b", "c", 1), ("x", "y", 5), ("y", "x", 1), ("a", "h", 1), ("h", "a", 9), ("h", "c", 1), ("x", "h", 2)]
    got = {r.site: r.score for r in movement.central_sites(spark.createDataFrame(moves, "from_site string, to_site string, moves bigint")).collect()}
    sites = sorted(got)
    share = np.zeros((len(sites), len(sites)))
    for source, target, n in moves:
        share[sites.index(target), sites.index(source)] = n
    out = share.sum(0)
    share = np.where(out > 0, share / np.maximum(out, 1), 1 / len(sites))
    want = np.linalg.solve(np.eye(len(sites)) - 0.85 * share, np.full(len(sites), 0.15 / len(sites)))
    assert [got[s] for s in sites] == pytest.approx(want.tolist(), rel=1e-4) and sum(got.values()) == pytest.approx(1)
    assert movement.central_sites(spark.createDataFrame([], "from_site string, to_site string, moves bigint")).count() == 0


def test_phones_at_a_site_at_once(spark):
    visits = [("p", "s", 0, 100), ("q", "s", 100, 200), ("r", "s", 150, 90_000), ("p", "s", 190, 200), ("q", "s", 80_000, 80_010), ("q", "t", 5, 6)]
    df = spark.createDataFrame([(p, s, at(a), at(b)) for p, s, a, b in visits], "phone string, site string, enter_ts timestamp, leave_ts timestamp")
    peaks = {r.site: (r.peak, r.peak_ts) for r in movement.site_peak_phones(df).collect()}
    assert peaks == {"s": (3, at(190)), "t": (1, at(5))}
    met = {(r.phone_a, r.phone_b): tuple(r)[2:] for r in movement.phone_contacts(df, slot_s=60).collect()}
    assert met == {("p", "q"): (at(190), 10, 1), ("p", "r"): (at(190), 10, 1), ("q", "r"): (at(150), 60, 1)}


def test_peaks_over_many_hours(spark):
    rng = random.Random(5)
    starts = [(rng.choice(["s", "t", None]), rng.randrange(20_000)) for _ in range(300)]
    # Some leave in the second in which others enter, some stay for hours, and some visits come twice.
    visits = [(s, a, a + rng.choice([1, 50, 5000, 15_000])) for s, a in starts]
    visits += [(s, b, b + 100) for s, _, b in visits[:50]] + visits[:20]
    df = spark.createDataFrame([(s, at(a), at(b)) for s, a, b in visits], "site string, enter_ts timestamp, leave_ts timestamp").repartition(4)
    result = movement.site_peak_phones(df)
    for site, peak, peak_ts in result.collect():
        own = [(a, b) for s, a, b in visits if s == site]
        present = {t: sum(a <= t < b for a, b in own) for t, _ in own}
        assert (peak, peak_ts) == (max(present.values()), at(min(t for t in present if present[t] == max(present.values()))))
    assert sorted(r.site or "" for r in result.collect()) == ["", "s", "t"]
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()
