"""Near-duplicate documents by MinHash, without comparing every pair of a group.

1. Each document becomes a set of word shingles and the minima of many universal hash
   functions over it.  Equal sets continue as one document.
2. Documents whose minima agree in a whole band share a bucket.  With 26 bands of 5, a pair
   at a similarity of 0.85 shares none with a probability of 2 in 10 million.
3. First every document is held against one other only, the first of its buckets that shares most
   bands with it.  This finds nearly all links of a group of copies, however large.
4. Buckets that still hold several components may hide further links.  There, signatures
   are compared between components, never within one, and only links leave the task.
5. A link counts once the full sets confirm it.  Components come from alternating
   large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.near_duplicates import shingle_sets
from loglens.llm.words import mix
from loglens.session import discard, materialize

BANDS, ROWS = 26, 5
# Pairs at the threshold agree in 85% of their minima; below 65% lie fewer than one in 10 million.
AGREE = 0.65

_rng = np.random.default_rng(12)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over each set, as 32 bits; no set may be empty."""
    tokens, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    found, hashed = np.empty((len(sets), BANDS * ROWS), np.uint32), np.empty_like(tokens)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        np.multiply(tokens, factor, out=hashed)
        hashed += shift
        found[:, k] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
    return found


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket number for each band of each signature."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40), bands.shape[:2])
    for k in range(ROWS):
        keys = mix(keys + bands[:, :, k])
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, set_id, signature) of rows (id, text); empty sets have no signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, signed = [], [], []
            for sets in shingle_sets(batch.column(1), size):
                counts += map(len, sets)
                full = [s for s in sets if len(s)]
                found = iter(minima(full) if full else ())
                signed += [next(found).tobytes() if len(s) else None for s in sets]
                # Two sums over differently mixed hashes identify a set.
                ids += [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                                              pa.array(signed, pa.binary())], ["id", "n_shingles", "set_id", "signature"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, set_id binary, signature binary")


def as_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), BANDS * ROWS)


def buckets(sets: DataFrame) -> DataFrame:
    """(band, node, hub) for every band that several signatures share; the hub is the smallest node in it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = band_keys(as_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))],
                                                 ["band", "node"])

    keys = sets.select("node", "signature").mapInArrow(cut, "band bigint, node bigint")
    shared = keys.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(shared, "band")


def common(a: np.ndarray, b: np.ndarray) -> int:
    """The number of elements that two sorted sets share."""
    return int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = common(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in their first ``n_keys`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(n_keys)), strict=True))
        start = 0
        for i, key in enumerate(keys):
            if key != last:
                held += [batch.slice(start, i - start)] if i > start else []
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        held += [batch.slice(start)] if len(batch) > start else []
    if held:
        yield pa.Table.from_batches(held)


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int, share: int = 500) -> DataFrame:
    """The pairs (node, hub) whose full shingle sets are at least ``percent`` similar.

    The text of a hub goes ahead of the texts it is held against, once for every ``share`` of
    them, so a hub with many partners is spread over tasks.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / share).cast("int").alias("parts"))
    wanted = pairs.join(parts, "hub").select("node", "hub", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), F.lit(1).alias("turn")).unionByName(
        parts.select(F.col("hub").alias("node"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("turn")))
    texts = docs.join(wanted, docs["id"] == wanted["node"]).select("hub", "part", "turn", "node", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = None
        for batch in batches:
            turns, linked, at = batch.column(2).to_pylist(), [], 0
            for sets in shingle_sets(batch.column(4), size):
                for tokens in sets:
                    if turns[at] == 0:
                        hub = tokens
                    elif similar(hub, tokens, percent):
                        linked.append(at)
                    at += 1
            rows = batch.take(pa.array(linked, pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column(3), rows.column(0)], ["node", "hub"])

    kind = pairs.schema["node"].dataType.simpleString()
    return texts.repartition("hub", "part").sortWithinPartitions("hub", "part", "turn").mapInArrow(compare, f"node {kind}, hub {kind}")


def star_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, the smallest nodes of their components.

    A large-star step links the larger neighbours of every node to its smallest one, a
    small-star step does so with its smaller neighbours and the node itself.  Alternating
    them ends with every node linked to its root alone.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = materialize(links.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).where("a > b").distinct(), "links")
    before = None
    while before != (now := state(edges)):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        small = smallest(large)
        after = materialize(small.select("a", F.col("least").alias("b")).unionByName(
            small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        discard(edges)
        before, edges = now, after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def first_partners(shared: DataFrame) -> DataFrame:
    """One pair (node, hub) for each node that isn't the first of all its buckets: the hub it meets most often."""
    met = shared.where("node > hub").groupBy("node", "hub").agg(F.count("*").alias("bands"))
    return met.groupBy("node").agg(F.min_by("hub", F.struct(-F.col("bands"), "hub")).alias("hub"))


def remaining_links(shared: DataFrame, sets: DataFrame, roots: DataFrame, docs: DataFrame, size: int, percent: int,
                    block: int = 1_000_000) -> DataFrame:
    """Links (node, hub) that join different components, from all buckets that hold several.

    In each bucket, the members outside its largest component are held against all members, in
    blocks of about ``block`` shingles, where a document counts as 500 more than it has.  A pair is looked at in the first band that it shares,
    and no further once other links have joined its components.
    """
    placed = shared.join(roots, "node", "left").join(sets.select("node", "n"), "node").select(
        "band", "node", F.coalesce("root", "node").alias("root"), (F.col("n") + 500).alias("n"))
    split = placed.groupBy("band", "root").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).groupBy("band").agg(
        F.max_by(F.struct("root", "n"), F.struct("rows", "root")).alias("main"), F.count("*").alias("roots"), F.sum("n").alias("n")).where(
        "roots > 1").select("band", F.col("main.root").alias("main"), F.ceil(F.col("n") / block).cast("int").alias("all_blocks"),
                            F.ceil((F.col("n") - F.col("main.n")) / block).cast("int").alias("few_blocks"))
    members = placed.join(split, "band").withColumn("few", F.col("root") != F.col("main"))

    def dealt(rows: DataFrame, own: str, other: str, few: bool) -> DataFrame:
        return rows.select("band", F.pmod(F.xxhash64("node"), f"{own}_blocks").cast("int").alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
                           F.lit(few).alias("few"), "node", "root")

    units = dealt(members, "all", "few", False).unionByName(dealt(members.where("few"), "few", "all", True))
    order = ["band", "all_block", "few_block"]
    full = units.join(sets.select("node", "signature"), "node").join(docs.withColumnRenamed("id", "node"), "node").select(
        *order, "few", "node", "root", "signature", "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups(batches, 3):
            found = link_unit(unit, size, percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(ids) for ids in zip(*found, strict=True)], ["node", "hub"])

    return full.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "node bigint, hub bigint")


def link_unit(unit: pa.Table, size: int, percent: int) -> list[tuple[int, int]]:
    """Links between the components of one work unit, as few as connect them."""
    few, nodes, component = np.array(unit["few"]), np.array(unit["node"]), np.array(unit["root"])
    signed = as_matrix(unit["signature"].combine_chunks())
    one, other = np.flatnonzero(few), np.flatnonzero(~few)
    same = np.zeros((len(one), len(other)), np.uint8)
    for k in range(BANDS * ROWS):
        same += signed[one, k][:, None] == signed[other, k]
    a, b = np.nonzero((same >= AGREE * BANDS * ROWS) & (component[one][:, None] != component[other]))
    likely = np.argsort(-same[a, b].astype(int), kind="stable")
    a, b = one[a[likely]], other[b[likely]]
    if not len(a):
        return []
    # The band of this unit, as a place in the signature.
    place = int(np.flatnonzero(band_keys(signed[:1])[0] == unit["band"][0].as_py())[0])
    earlier = np.zeros(len(a), bool)
    for k in range(place):
        earlier |= (signed[a, k * ROWS:(k + 1) * ROWS] == signed[b, k * ROWS:(k + 1) * ROWS]).all(1)
    used = np.unique(np.concatenate([a[~earlier], b[~earlier]]))
    sets = dict(zip(used.tolist(), (s for part in shingle_sets(unit["text"].combine_chunks().take(pa.array(used)), size) for s in part), strict=True))
    joined: dict[int, int] = {}

    def root(i: int) -> int:
        while i in joined:
            i = joined[i]
        return i

    links = []
    for i, j in zip(a[~earlier].tolist(), b[~earlier].tolist(), strict=True):
        r, t = root(int(component[i])), root(int(component[j]))
        if r != t and similar(sets[i], sets[j], percent):
            joined[max(r, t)] = min(r, t)
            links.append((int(nodes[i]), int(nodes[j])))
    return links


def minhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """One row per input row: id, n_shingles, component_id, kept.

    Words are split at ASCII white space, A-Z count as a-z.  Two documents link when their
    sets of ``size``-word shingles have a Jaccard similarity of at least ``percent``, which
    must be 85 or more; a shorter text has one shingle, all its words.  ``component_id`` is the
    smallest id reachable by links, and the document with that id is kept.  Texts without
    words (null, empty) link with nothing.  A row with a null id gets the component of equal
    texts, or null, and isn't kept.  Rows that share an id may end in one component.  Ids are
    integers, an empty table gives an empty result, and further columns are ignored.
    """
    if percent < 85:
        raise ValueError("the bands only find pairs that are at least 85% similar")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(signatures(texts, size), "signatures")
    sets = materialize(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("node"), F.any_value("n_shingles").alias("n"), F.any_value("signature").alias("signature")), "signed-sets")
    shared = materialize(buckets(sets), "shared-buckets")
    roots = star_components(confirm(first_partners(shared), texts, size, percent))
    more = remaining_links(shared, sets, roots, texts, size, percent)
    roots = star_components(roots.withColumnRenamed("root", "hub").unionByName(more))
    named = sets.select("set_id", "node").join(roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("component_id"))
    found = signed.select("id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def run_minhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its component of near-duplicates; the first of each is kept."""
    return minhash_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
