"""The trie of conversation prefixes: which conversations begin with the same turns.

Each turn becomes a digest, and each conversation the path of digests of its prefixes.
Equal conversations become one row.  The trie is found by peeling: from the greatest
depth up, conversations that end at a depth join the nodes that survived from below; every
node then loses its last turn, and nodes left with the same prefix merge.  All figures of
a node are complete when its depth is peeled.

Rows are ranged by path, so that the conversations below most nodes are in one task, which
peels them alone.  A node whose conversations lie in neighbouring ranges stays open;
there are at most as many of these as ranges times their common depth, and a second
peeling merges them.  So neither a common first turn nor a long conversation is one
task's load or needs a job for each depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import floor_div
from loglens.session import materialize

DIGEST = 16
CHUNK = 1000
NOBODY = hashlib.sha256(b"").hexdigest()

# What a trie returns for each node, and the columns it needs until all nodes are complete: the digest
# of the node, that of its parent if it is still open, and for an open node its path.
RESULT = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends_sha256 string")
NODE = f"{RESULT}, key binary, above binary, path binary, chars binary"


class Part(NamedTuple):
    """What is known of a node: figures of itself and of what is complete below it.

    ``path`` and ``chars`` (a digest and a 32-bit length for each turn) may run on beyond the node.
    """

    path: bytes
    chars: bytes
    first: int
    convs: int
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as structs of a digest and a number of characters.

    A null role or text counts as empty.  Turns go by ``turn_col``, null first; those with the same
    number are ordered by digest, so the order is the same in every run.  Texts themselves are
    not shuffled.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)), 1, DIGEST)
    rows = turns.select(F.col(id_col).cast("bigint").alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), digest.alias("digest"), F.char_length(text).alias("chars")).alias("t"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def with_paths(convs: DataFrame) -> DataFrame:
    """(conv_id, key, path, chars): the digests of all prefixes, and of the whole conversation."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, paths, chars = [], [], []
            for turns in batch.column(1).to_pylist():
                path = [b""]
                for turn in turns:
                    path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=DIGEST).digest())
                keys.append(path[-1])
                paths.append(b"".join(path))
                chars.append(np.array([turn["chars"] for turn in turns], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in (keys, paths, chars))],
                                             ["conv_id", "key", "path", "chars"])

    return convs.select("conv_id", "turns").mapInArrow(walk, "conv_id bigint, key binary, path binary, chars binary")


def member_digests(members: DataFrame) -> DataFrame:
    """(key, ends): SHA-256 over the ascending conv_ids of each key, joined by commas.

    The ids are first joined in chunks, in parallel; the digest then reads chunk after chunk, so
    it holds one chunk of a key at a time, however many conversations are equal.
    """
    chunks = members.groupBy("key", floor_div(F.col("conv_id"), CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for next_key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if next_key == key:
                    state.update(b"," + ids.encode())
                else:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = next_key, hashlib.sha256(ids.encode())
            yield from as_batch(done)
        if state:
            yield from as_batch([(key, state.hexdigest())])

    def as_batch(done: list[tuple[bytes, str]]) -> Iterator[pa.RecordBatch]:
        if done:
            keys, ends = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ends)], ["key", "ends"])

    return chunks.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids").mapInArrow(
        digest, "key binary, ends string")


def merge(parts: list[Part]) -> Part:
    """One node from everything known of it."""
    one = parts[0]
    return one if len(parts) == 1 else one._replace(
        first=min(p.first for p in parts), convs=sum(p.convs for p in parts), children=sum(p.children for p in parts),
        leaves=sum(p.leaves for p in parts), saved=sum(p.saved for p in parts), ends=next((p.ends for p in parts if p.ends), None))


def peel(parts: Iterable[Part], open_nodes: frozenset[bytes] = frozenset()) -> Iterator[tuple]:
    """All nodes above the given parts, as rows of ``NODE``, deepest first.

    A node among ``open_nodes`` is given back as it is, without the last step of its figures,
    and adds nothing to its parent, which is open too.
    """
    ended: dict[int, list[Part]] = {}
    for part in parts:
        ended.setdefault(len(part.path) // DIGEST, []).append(part)
    survived: list[Part] = []
    below: dict[bytes, list[tuple]] = {}
    for depth in range(max(ended, default=-1), -1, -1):
        groups: dict[bytes, list[Part]] = {}
        for part in [*survived, *ended.pop(depth, ())]:
            groups.setdefault(digest_at(part.path, depth), []).append(part)
        children, below, survived = below, {}, []
        for key, known in groups.items():
            node, complete = merge(known), key not in open_nodes
            for first, *figures in children.get(key, ()):
                yield (first, depth + 1, node.first if complete else None, *figures, None if complete else key, None, None)
            if not complete:
                yield (node.first, depth, None, node.convs, node.children, node.leaves, node.saved, node.ends, key, None,
                       node.path[:depth * DIGEST], node.chars[:depth * 4])
                continue
            last = int.from_bytes(node.chars[depth * 4 - 4:depth * 4], "little") if depth else 0
            leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * last
            figures = (node.convs, node.children, leaves, saved, node.ends or NOBODY, key)
            if depth:
                survived.append(Part(node.path, node.chars, node.first, node.convs, 1, leaves, saved))
                below.setdefault(digest_at(node.path, depth - 1), []).append((node.first, *figures))
            else:
                yield (node.first, 0, None, *figures, None, None, None)


def digest_at(path: bytes, depth: int) -> bytes:
    """The digest of the first ``depth`` turns, empty for the root."""
    return path[depth * DIGEST - DIGEST:depth * DIGEST] if depth else b""


def shared_nodes(a: bytes, b: bytes) -> Iterator[bytes]:
    """Digests of the nodes that two paths have in common, from the root on."""
    for depth in range(min(len(a), len(b)) // DIGEST + 1):
        if digest_at(a, depth) != digest_at(b, depth):
            return
        yield digest_at(a, depth)


def as_batches(rows: Iterator[tuple], size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Rows of ``NODE`` as Arrow batches."""
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, NODE.split(", "))])
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block, strict=True), schema, strict=True)], schema=schema)


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, given rows (conv_id, turns) as ``conversations`` makes them.

    Columns, all of type long but the last: ``conv_id``, the smallest conversation that begins so;
    ``depth``; ``parent_conv_id``, the parent's conv_id, null for the root; ``n_convs``, the
    conversations that begin so; ``n_children``; ``n_leaves``, the childless nodes from here on;
    ``saved_tokens``, the characters that need not be read again if each node from here on is
    read once instead of once per conversation; and ``ends_sha256``, a digest of the conversations
    that end here.  A conversation without turns ends at the root.  Each ``conv_id`` may occur
    once.  An empty table has no nodes, not even a root.  One conversation's digests (20 bytes
    a turn) must fit in a task.
    """
    members = materialize(with_paths(convs), "conversation-paths")
    # A conversation that many share is counted before the shuffle.
    distinct = members.groupBy("key").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("convs"), F.any_value("path").alias("path"), F.any_value("chars").alias("chars"))
    ranged = materialize(distinct.join(member_digests(members), "key").drop("key").repartitionByRange("path").withColumn(
        "range", F.spark_partition_id()), "conversation-ranges")
    edges = ranged.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("range").collect()
    open_nodes: dict[int, set[bytes]] = {r["range"]: set() for r in edges}
    for left, right in pairwise(edges):
        for r in (left, right):
            open_nodes[r["range"]].update(shared_nodes(bytes(left.high), bytes(right.low)))

    def peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        if rows:
            parts = (Part(r["path"], r["chars"], r["first"], r["convs"], ends=r["ends"]) for r in rows)
            yield from as_batches(peel(parts, frozenset(open_nodes[rows[0]["range"]])))

    def peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [Part(r["path"], r["chars"], r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"])
                 for batch in batches for r in batch.to_pylist()]
        yield from as_batches(peel(parts))

    nodes = materialize(ranged.repartitionById(max(open_nodes, default=0) + 1, "range").mapInArrow(peel_range, NODE), "trie-nodes")
    # Few rows, as said above: one for each range and depth at which it meets the next.
    top = materialize(nodes.where("path IS NOT NULL").repartition(1).mapInArrow(peel_open, NODE), "trie-top")
    parents = top.select(F.col("key").alias("above"), F.col("conv_id").alias("found"))
    complete = nodes.where("path IS NULL").join(F.broadcast(parents), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "found"))
    columns = [c.split()[0] for c in RESULT.split(", ")]
    return complete.select(columns).unionByName(top.select(columns))


def continue_first_of_hundred(convs: DataFrame) -> DataFrame:
    """Begin each conversation like the first of its hundred, as when chats branch off a shared opening.

    Conversation c takes the first h turns of conversation ``c - c % 100`` (none if that is missing), then
    its own from turn h on, where h is ``crc32(c) % 6``.
    """
    opening = convs.where("conv_id % 100 = 0").select(F.col("conv_id").alias("of"), F.slice("turns", 1, 5).alias("opening"))
    h = (F.crc32(F.col("conv_id").cast("string")) % 6).cast("int")
    joined = convs.join(opening, F.col("conv_id") - F.col("conv_id") % 100 == F.col("of"), "left")
    own = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(F.coalesce(F.slice("opening", F.lit(1), h), F.slice("turns", 1, 0)), own).alias("turns"))


def run_prefix_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefixes that conversations share once every hundred of them branch off a common opening."""
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    return prefix_trie(continue_first_of_hundred(conversations(turns)))
