"""MinHash duplicates against a comparison of all pairs of shingle sets."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import minhash_dedup


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def plain_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    holders = {}
    for i, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    pairs = {pair for same in holders.values() for pair in combinations(sorted(same), 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in smallest_reachable(sets, links).items()}


def made_up():
    """Copies that drift apart step by step, so that groups hang together by chains of links."""
    rng = random.Random(6)
    word = lambda: rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()) + rng.choice("aeiou")
    texts = [None, "", " \n", "one two", "One  two", "one two three"]
    for _ in range(6):
        text = [word() for _ in range(rng.randint(60, 150))]
        for _ in range(12):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = word()
    texts += [texts[10], texts[10].upper(), " ".join(word() for _ in range(30_000))]
    rng.shuffle(texts)
    return {i * 3: t for i, t in enumerate(texts)}


def test_components_equal_all_pairs(spark):
    texts = made_up()
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id int, text string, node string, hub int").repartition(3)
    got = minhash_dedup.minhash_duplicates(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash_dedup.minhash_duplicates(table.where("false")).count() == 0


def test_null_and_repeated_ids(spark):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(None, a), (4, a), (4, a), (None, b), (None, None), (9, f"{a} end")]
    got = minhash_dedup.minhash_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == sorted(
        [(None, 4, False), (4, 4, True), (4, 4, True), (None, None, False), (None, None, False), (9, 4, False)], key=str)


@pytest.mark.parametrize("block", [1_000_000, 3000])
def test_buckets_give_all_links_between_components(spark, block):
    """Even when no link is known yet, and with buckets cut into blocks."""
    texts = {i: t for i, t in made_up().items() if shingles(t)}
    rows = spark.createDataFrame(list(texts.items()), "id bigint, text string")
    signed = minhash_dedup.signatures(rows, 5).groupBy("set_id").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")).cache()
    known = spark.createDataFrame([], "node bigint, root bigint")
    links = minhash_dedup.remaining_links(minhash_dedup.buckets(signed), signed, known, rows, 5, 85, block).collect()
    nodes = {r.node for r in signed.collect()}
    want = {i: root for i, (_, root) in plain_components({i: texts[i] for i in nodes}).items()}
    assert smallest_reachable(nodes, [tuple(r) for r in links]) == want


def test_stars_join_chains(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    got = minhash_dedup.star_components(spark.createDataFrame(links, "node bigint, hub bigint")).collect()
    want = smallest_reachable({i for link in links for i in link}, links)
    assert {r.node: r.root for r in got} == {i: r for i, r in want.items() if i != r}


def test_groups_run_over_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 4]
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:j])], ["k"]) for i, j in ((0, 1), (1, 4), (4, 4), (4, 6), (6, 8))]
    assert [t["k"].to_pylist() for t in minhash_dedup.groups(iter(batches), 1)] == [[1, 1], [2], [3, 3, 3, 3], [4]]


def test_query_equals_all_pairs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = minhash_dedup.run_minhash_duplicates(spark, folder)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == plain_components({r.doc_id: r.text for r in docs})
    assert got.where(F.col("kept") != (F.col("doc_id") == F.col("component_id"))).count() == 0
