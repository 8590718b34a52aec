"""Documents whose word shingles overlap, joined through signature trees.

1. Each document becomes a set of hashed shingles and a min-hash signature.
   Equal sets collapse into one representative.
2. Representatives that agree on a band of their signatures may be similar.
   With 40 bands of 4 min-hashes, a pair at the threshold of 0.75 shares no band
   with a probability of 3 in 10 million, and closer pairs far more rarely.
   Chains of such pairs form families; no pair list is made.
3. Families meet in work units of bounded size.  There, documents are the leaves
   of a tree whose nodes hold the OR of the token bitmaps below and the range of
   set sizes.  The tree is traversed against itself: node pairs that can't
   reach the threshold, or whose documents are already connected, are skipped,
   and the remaining leaf pairs are compared exactly.
4. A family larger than a unit is cut into blocks, one unit each.  A few of its
   documents, the anchors, go to every block and so connect the copies in all of them.
   In most large families this leaves one component that holds nearly everything.
   Only documents outside it still have to meet the other blocks.
5. Links found in different units are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import distinct_per_row, mix, split_words, text_slices, windows
from loglens.operators.components import connected_components
from loglens.session import materialize

BANDS, ROWS = 40, 4
BITS = 4096
FAN_OUT = 8
# Anchors of a large family add this share to each of its units.
ANCHORS = 1 / 16

_rng = np.random.default_rng(1)
_FLIPS = _rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The distinct shingle hashes of every row, slice by slice.

    A text with fewer than ``size`` words has one shingle, its whole word sequence;
    one without words has none.
    """
    for _, _, data, offsets in text_slices(column):
        words = split_words(data, offsets, lower=True)
        sets = distinct_per_row(*windows(words, size))
        counts = np.diff(words.first)
        for short in range(1, size):
            rows = np.flatnonzero(counts == short)
            if len(rows):
                hashes, first = windows(words, short)
                for i, h in zip(rows.tolist(), mix(hashes[first[rows]] + np.uint64(short)), strict=True):
                    sets[i] = np.array([h])
        yield sets


def min_hash_bands(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each set; no set may be empty."""
    tokens = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        low = np.minimum.reduceat((tokens ^ _FLIPS[k]) * _FACTORS[k], starts)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + low + np.uint64(k + 1 << 33))
    return keys.view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(id, n_shingles, set_id, bands) per row; bands are null for empty sets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, bands = [], [], []
            for sets in shingle_sets(batch.column(1), size):
                counts += map(len, sets)
                full = [s for s in sets if len(s)]
                keys = iter(min_hash_bands(full)) if full else iter(())
                bands += [next(keys) if len(s) else None for s in sets]
                # Two sums over differently mixed hashes identify a set.
                ids += [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_id", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {kind}, n_shingles bigint, set_id binary, bands array<bigint>")


class Node:
    """A tree node: size range and OR-combined token bitmap of the documents below it.

    ``spare`` is the most tokens by which any one set exceeds its own bitmap's bits.
    """

    def __init__(self, children: list[Node] = (), doc: int = -1, tokens: np.ndarray | None = None):
        self.children, self.doc, self.tokens = children, doc, tokens
        if tokens is None:
            self.low = min(c.low for c in children)
            self.high = max(c.high for c in children)
            self.spare = max(c.spare for c in children)
            self.bits = 0
            for c in children:
                self.bits |= c.bits
            self.doc = children[0].doc
        else:
            self.low = self.high = len(tokens)
            marks = np.zeros(BITS, bool)
            marks[(tokens % np.uint64(BITS)).astype(np.int64)] = True
            self.bits = int.from_bytes(np.packbits(marks).tobytes(), "big")
            self.spare = self.low - self.bits.bit_count()
        self.joined = tokens is not None


def build_tree(docs: list[Node]) -> Node:
    """Similar sets often share their smallest hash, so that order puts them side by side."""
    level = sorted(docs, key=lambda d: (int(d.tokens[0]), d.low))
    while len(level) > 1:
        level = [Node(level[i:i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
    return level[0]


class Links:
    """Connects similar documents of trees."""

    def __init__(self, n: int, percent: int):
        self.parent, self.percent = list(range(n)), percent

    def root(self, doc: int) -> int:
        while self.parent[doc] != doc:
            self.parent[doc] = doc = self.parent[self.parent[doc]]
        return doc

    def joined(self, node: Node) -> bool:
        """Whether all documents below the node are known to be connected."""
        if not node.joined:
            node.joined = (all(map(self.joined, node.children))
                           and len({self.root(c.doc) for c in node.children}) == 1)
        return node.joined

    def similar(self, overlap: int, sizes: int) -> bool:
        return 100 * overlap >= self.percent * (sizes - overlap)

    def possible(self, a: Node, b: Node) -> bool:
        if 100 * a.high < self.percent * b.low or 100 * b.high < self.percent * a.low:
            return False
        return self.similar((a.bits & b.bits).bit_count() + min(a.spare, b.spare), a.low + b.low)

    def traverse(self, a: Node, b: Node) -> None:
        if self.joined(a) and self.joined(b) and self.root(a.doc) == self.root(b.doc):
            return
        if a is b:
            for i, child in enumerate(a.children):
                for other in a.children[i:]:
                    self.traverse(child, other)
        elif self.possible(a, b):
            if a.children and (not b.children or a.high >= b.high):
                for child in a.children:
                    self.traverse(child, b)
            elif b.children:
                for child in b.children:
                    self.traverse(a, child)
            elif self.similar(len(np.intersect1d(a.tokens, b.tokens, assume_unique=True)), a.low + b.low):
                self.parent[self.root(a.doc)] = self.root(b.doc)


def join_unit(unit: pd.DataFrame, percent: int) -> pd.DataFrame:
    """(node, hub) for the roots that the documents of a unit connect; connected roots share a hub.

    Documents of side 0 meet each other, those of side 1 meet those of side 2.
    """
    roots, links = unit["root"].tolist(), Links(len(unit), percent)
    known: dict[int, int] = {}
    for i, root in enumerate(roots):
        links.parent[i] = known.setdefault(root, i)
    leaves = [Node(doc=i, tokens=np.frombuffer(tokens, np.uint64)) for i, tokens in enumerate(unit["tokens"])]
    trees: dict[int, dict[int, Node]] = {}
    for (family, side), rows in unit.groupby(["family", "side"]).indices.items():
        trees.setdefault(family, {})[side] = build_tree([leaves[i] for i in rows])
    for sides in trees.values():
        if 0 in sides:
            links.traverse(sides[0], sides[0])
        elif len(sides) == 2:
            links.traverse(sides[1], sides[2])
    met: dict[int, set[int]] = {}
    for i, root in enumerate(roots):
        met.setdefault(links.root(i), set()).add(root)
    return pd.DataFrame([(root, roots[i]) for i, found in met.items() if len(found) > 1 for root in found],
                        columns=["node", "hub"])


def first_units(members: DataFrame, units: int, unit_tokens: int) -> DataFrame:
    """Where the documents of each family meet first: (node, family, root, side, unit, row, col).

    ``members`` has (node, family, weight), the weight being that of the family.  Small families
    share units; a large one has a unit for each block, and its anchors are in all of them.
    """
    blocks = F.ceil(F.col("weight") / unit_tokens).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    anchor = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 40)) < F.lit(ANCHORS * unit_tokens * (1 << 40)) / F.col("weight")
    return members.select(
        "node", "family", F.col("node").alias("root"), F.lit(0).alias("side"),
        F.when(blocks == 1, F.pmod(F.xxhash64("family"), F.lit(units))).otherwise(F.col("family")).alias("unit"),
        F.explode(F.when((blocks > 1) & anchor, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))).alias("row"),
        F.when(blocks == 1, -1).otherwise(0).alias("col"))


def second_units(members: DataFrame, roots: DataFrame, unit_tokens: int) -> DataFrame:
    """Where documents outside the main component of a large family meet all of its documents.

    ``members`` has (node, family, n) of large families, ``roots`` (node, component) of linked documents.
    """
    placed = members.join(roots.select("node", "component"), "node", "left").select(
        "node", "family", "n", F.coalesce("component", "node").alias("root"))
    shares = placed.groupBy("family", "root").agg(F.sum("n").alias("n")).groupBy("family").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"))
    cut = shares.where("all > most").select(
        "family", "main", F.ceil(F.col("all") / unit_tokens).cast("int").alias("rows"),
        F.ceil((F.col("all") - F.col("most")) / unit_tokens).cast("int").alias("cols"))
    open_ = placed.join(cut, "family")
    spot = F.xxhash64("node")
    every = open_.select("node", "family", "root", F.lit(1).alias("side"), F.col("family").alias("unit"),
                         F.pmod(spot, "rows").cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("cols") - 1)).alias("col"))
    others = open_.where("root <> main").select(
        "node", "family", "root", F.lit(2).alias("side"), F.col("family").alias("unit"),
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(spot, "cols").cast("int").alias("col"))
    return every.unionByName(others)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 75, unit_tokens: int = 4_000_000) -> DataFrame:
    """One row per input row: id, n_shingles, component_id.

    Words are split at ASCII white space, A-Z count as a-z.  Two documents link when
    their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent``; the component is the smallest id reachable by links.  Texts without
    words (null, empty) link with nothing.  ``unit_tokens`` is about how many set elements
    one work unit holds.  Ids are integers.  A row with a null id gets the component of equal
    texts, or null.  Rows that share an id may end in one component.  An empty table gives an empty
    result, and further columns are ignored.
    """
    signed = materialize(signatures(docs, id_col, text_col, size), "shingle-signatures")
    sets = materialize(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("node"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")),
        "shingle-sets")
    keys = sets.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    families = connected_components(keys.join(shared, "band").select("node", "hub"), "node", "hub")
    weighed = families.join(sets.select("node", "n"), "node").select("node", F.col("component").alias("family"), "n")
    weights = weighed.groupBy("family").agg(F.sum("n").alias("weight"))
    total, largest = weights.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.max("weight"), F.lit(0))).first()
    kind = docs.schema[id_col].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [s.tobytes() for sets in shingle_sets(batch.column(1), size) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["places", "tokens"])

    def links(places: DataFrame) -> DataFrame:
        """What the documents of each unit connect; a text is read and tokenised once for all its places."""
        place = F.struct("family", "root", "side", "unit", "row", "col")
        listed = places.groupBy(F.col("node").alias(id_col)).agg(F.collect_list(place).alias("places"))
        tokens = docs.select(id_col, text_col).join(listed, id_col).select("places", text_col).mapInArrow(
            tokenise, f"places {listed.schema['places'].dataType.simpleString()}, tokens binary")
        return tokens.select(F.inline("places"), "tokens").groupBy("unit", "row", "col").applyInPandas(
            lambda unit: join_unit(unit, percent), f"node {kind}, hub {kind}")

    found = links(first_units(weighed.join(weights, "family"), 1 + total // unit_tokens, unit_tokens))
    components = connected_components(found, "node", "hub")
    if largest > unit_tokens:
        large = weighed.join(weights.where(F.col("weight") > unit_tokens).select("family"), "family")
        more = links(second_units(large, components, unit_tokens))
        components = connected_components(
            components.select("node", F.col("component").alias("hub")).unionByName(more), "node", "hub")
    named = sets.select("set_id", "node").join(components, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"))
    return signed.select("id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component of similar documents that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
