"""Queries without a SQL statement, checked against plain Python over the same rows.

Exact queries must match exactly; approximate ones must meet their error bounds.
"""

from __future__ import annotations

import datetime
import os
from collections import Counter, defaultdict

import pytest

from loglens.plans import agent, cell, clicks, game, geoip
from loglens.streaming import jobs as streams

UTC = datetime.timezone.utc


def py_tokens(line: str) -> list[str]:
    stripped = line.rstrip(" ")
    if line != "" and stripped == "":
        return []
    return stripped.split(" ")


def agent_events(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "agent_events.parquet")).collect()
    events = {}
    for r in rows:
        events[(r.agent, r.seq)] = (r.received, bytes(r.body).decode("utf-8", "replace"))
    return events


def topic_values(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "game_topic.parquet")).collect()
    recs = {}
    for r in rows:
        recs[(r.topic, r.kafka_partition, r.offset)] = r.value
    return [v for v in recs.values() if v is not None]


def epoch(ts: datetime.datetime) -> float:
    return ts.replace(tzinfo=UTC).timestamp() if ts.tzinfo is None else ts.timestamp()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_agent_lines_and_tokens(spark, data_dir):
    events = agent_events(spark, data_dir)
    lines = {(r.agent, r.seq): r.line for r in agent.run_agent_lines(spark, data_dir).collect()}
    assert lines == {k: v[1] for k, v in events.items()}
    toks = Counter((r.agent, r.seq, r.pos, r.word)
                   for r in agent.run_agent_tokens(spark, data_dir).collect())
    want = Counter((a, s, i, w) for (a, s), (_, line) in events.items()
                   for i, w in enumerate(py_tokens(line)))
    assert toks == want


def test_word_counts(spark, data_dir):
    events = agent_events(spark, data_dir)
    want = Counter(w for _, line in events.values() for w in py_tokens(line))
    got = {r.word: r.n for r in agent.run_word_count_file(spark, data_dir).collect()}
    assert got == dict(want)
    ordered = [(r.n, r.word) for r in agent.run_word_count_sorted(spark, data_dir).collect()]
    assert ordered == sorted(ordered) and dict((w, n) for n, w in ordered) == dict(want)
    running = {r.word: r.n for r in streams.run_running_word_count(spark, data_dir).collect()}
    assert running == dict(want)


def test_interval_and_sliding_word_counts(spark, data_dir):
    events = agent_events(spark, data_dir)
    per_interval, sliding = Counter(), Counter()
    for received, line in events.values():
        sec = epoch(received)
        interval = int(sec // 5) * 5
        for w in py_tokens(line):
            per_interval[(interval, w)] += 1
            last_start = int(sec // 10) * 10
            for start in (last_start - 20, last_start - 10, last_start):
                sliding[(start, w)] += 1
    got = {(int(epoch(r.interval_start)), r.word): r.n
           for r in streams.run_agent_batch_word_count(spark, data_dir).collect()}
    assert got == dict(per_interval)
    got = {}
    for r in streams.run_sliding_word_count(spark, data_dir).collect():
        assert epoch(r.window_end) - epoch(r.window_start) == 30
        got[(int(epoch(r.window_start)), r.word)] = r.n
    assert got == dict(sliding)


def test_topic_word_counts(spark, data_dir):
    want = Counter(w for v in topic_values(spark, data_dir) for w in py_tokens(v))
    running = {r.word: r.n for r in streams.run_topic_running_word_count(spark, data_dir).collect()}
    per_batch = {r.word: r.n for r in streams.run_topic_resume_word_count(spark, data_dir).collect()}
    assert running == dict(want) and per_batch == dict(want)


def test_item_use_window_times(spark, data_dir):
    from loglens.plans import topic

    uses = topic.run_parse_item_uses(spark, data_dir).collect()
    want = defaultdict(list)
    for u in uses:
        sec = epoch(u.ts)
        last_start = int(sec // 15) * 15
        for start in (last_start - 15, last_start):
            want[(start, u.user)].append(u.ts)
    got = {(int(epoch(r.window_start)), r.user): list(r.times)
           for r in streams.run_item_use_window_times(spark, data_dir).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_components_match_union_find(spark, data_dir):
    events = cell.cell_events(cell._lines(spark, data_dir)).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    slots = {}
    for e in events:
        slot = (e.site, int(epoch(e.ts) // 3600))
        find(e.phone)
        if slot in slots:
            a, b = find(slots[slot]), find(e.phone)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            slots[slot] = e.phone
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.phone: (r.component, r.size) for r in cell.run_co_visit_components(spark, data_dir).collect()}
    assert got == want


def test_heavy_hitter_urls(spark, data_dir):
    exact = {r.url: r.hits for r in clicks.run_url_hits(spark, data_dir).collect()}
    n = sum(exact.values())
    got = {r.url: r.hits_est for r in clicks.run_approx_top_urls(spark, data_dir).collect()}
    for url, hits in exact.items():
        if hits >= 0.01 * n:
            assert url in got, url
        if hits < 0.005 * n:
            assert url not in got, url
    for url, est in got.items():
        assert abs(est - exact[url]) <= 0.001 * n


def test_approx_distinct_ips_and_dau(spark, data_dir):
    located = geoip.run_access_with_province(spark, data_dir).collect()
    exact = defaultdict(set)
    for r in located:
        exact[r.province].add(r.ip_num)
    got = {r.province: r.ips_est for r in
           geoip.run_approx_distinct_ips_per_province(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for province, ips in exact.items():
        assert abs(got[province] - len(ips)) <= 0.05 * len(ips)
    events = game.game_events(game._lines(spark, data_dir)).collect()
    active = defaultdict(set)
    for e in events:
        if e.kind in ("1", "2"):
            active[e.ts.date()].add(e.user)
    est = {r.day: r.dau_est for r in game.run_approx_daily_active_users(spark, data_dir).collect()}
    assert set(est) == set(active)
    for day, users in active.items():
        assert abs(est[day] - len(users)) <= 0.05 * len(users)


def test_visit_quantiles_rank_error(spark, data_dir):
    visits = defaultdict(list)
    for v in cell.run_site_visits_paired(spark, data_dir).collect():
        visits[v.site].append(v.seconds)
    got = {r.site: r for r in cell.run_approx_site_dwell_quantiles(spark, data_dir).collect()}
    assert set(got) == set(visits)
    for site, lengths in visits.items():
        lengths.sort()
        n = len(lengths)
        assert got[site].visits == n
        for q, value in ((0.5, got[site].p50), (0.9, got[site].p90)):
            below = sum(1 for x in lengths if x < value)
            upto = sum(1 for x in lengths if x <= value)
            target = q * n
            # Some rank of the value (between `below` and `upto`) lies within
            # 1% of n of the target, or one position when n is small.
            slack = max(0.01 * n, 1)
            assert below - slack <= target <= upto + slack, (site, q, value)
