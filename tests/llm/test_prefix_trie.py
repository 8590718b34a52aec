"""The trie of conversation prefixes against one made by listing every prefix."""

import hashlib
import os
import random
import zlib

import pytest

from loglens.llm import prefix_trie


def plain_trie(convs):
    """Rows as the operator returns them, from {conv_id: [(role, text), ...]}; subtrees are summed from the leaves up."""
    members, children = {}, {}
    for i, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids, below = members[node], children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(ids) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in sorted(ids) if len(convs[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def as_table(spark, convs):
    """Shuffled turns; the text column's neighbour has a name that the operator uses itself."""
    rows = [(i, n, role or None, text or None, "x") for i, turns in convs.items() for n, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path string").repartition(3)


def got(trie):
    return sorted(map(tuple, trie.collect()), key=str)


def made_up(n, seed):
    """Chats from few different turns, so that many share their beginning or all of it."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "Ünd?", "x" * 30]))
    convs = {i: [turn() for _ in range(rng.randint(1, 5))] for i in range(n)}
    convs |= {10_000 + i * 7: [("user", "same"), ("assistant", "same")] for i in range(n // 3)}
    long = [("user", str(i)) for i in range(60)]
    return convs | {5000: long, 5001: long[:-1], 5002: [*long[:-1], ("user", "other")], -3: long[:40]}


@pytest.mark.parametrize("n, ranges", [(4, 8), (90, 8), (90, 40)])
def test_trie_equals_listing_all_prefixes(spark, n, ranges):
    convs, before = made_up(n, n), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many ranges, so many open nodes
    try:
        assert got(prefix_trie.prefix_trie(prefix_trie.conversations(as_table(spark, convs)))) == plain_trie(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_empty_conversations_and_tables(spark):
    convs = spark.createDataFrame([(3, []), (12, [])], "conv_id bigint, turns array<struct<digest: binary, chars: int>>")
    ends = hashlib.sha256(b"3,12").hexdigest()
    assert got(prefix_trie.prefix_trie(convs)) == [(3, 0, None, 2, 0, 1, 0, ends)]
    assert got(prefix_trie.prefix_trie(convs.where("false"))) == []


def test_null_turns_come_first_and_repeated_ones_stay(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "user", "b")]
    trie = prefix_trie.prefix_trie(prefix_trie.conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    assert [r[:4] for r in got(trie)] == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2), (1, 3, 1, 2)]


def test_query_joins_openings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    convs = {}
    for r in sorted(spark.read.parquet(f"{folder}/conversations.parquet").collect(), key=lambda r: r.turn):
        convs.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    head = {c: zlib.crc32(str(c).encode()) % 6 for c in convs}
    joined = {c: convs.get(c - c % 100, [])[:head[c]] + turns[head[c]:] for c, turns in convs.items()}
    assert got(prefix_trie.run_prefix_trie(spark, folder)) == plain_trie(joined)
