"""Product quantisation of vectors, with codebooks learnt by Lloyd rounds over cover trees.

A vector is cut into equal parts, and each part is coded by the nearest entry of its own
codebook.  Components become integers first, so codebooks, codes and errors don't depend
on how the rows are spread over tasks.

1. Each task builds cover trees over the parts of its vectors once, and saves them.  A
   node's points lie side by side, so running sums give the sum of any subtree.
2. In each round a task walks its trees against the current codebooks.  By the triangle
   inequality, a subtree belongs whole to the entry nearest to its centre when every other
   entry is farther by more than twice the subtree's radius; its sum is then added at once.
   Only other nodes are opened, down to exact comparisons.
3. The sums of all tasks, a fixed number of values, give the next codebooks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize

TREE_ROWS = 4096
LEAF = 16
LARGEST = 1 << 28


class Forest(NamedTuple):
    """The cover trees of some vectors, one for each part.

    ``points`` has the parts of all trees in tree order, and ``owner`` the row each comes from.
    Node i covers points ``start[i]:end[i]``, the first of them its centre, and its children
    are nodes ``child[i]:last[i]``.  The first nodes are the roots, in order of the parts.
    """

    points: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    last: np.ndarray
    part: np.ndarray


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def cover(points: np.ndarray, reach: float) -> list[tuple[np.ndarray, float]]:
    """Groups of points within ``reach`` of their first one, and each group's radius."""
    groups, left = [], np.arange(len(points))
    while len(left):
        away = np.sqrt(squares(points[left], points[left[0]]))
        near = away <= reach
        groups.append((left[near], float(away[near].max())))
        left = left[~near]
    return groups


def plant(vectors: np.ndarray) -> Forest:
    """Build the trees of vectors given as (part, row, component)."""
    parts, rows, width = vectors.shape
    points, owner = vectors.reshape(-1, width).copy(), np.tile(np.arange(rows), parts)
    nodes = [(k * rows, (k + 1) * rows, float(np.sqrt(squares(vectors[k], vectors[k, 0]).max())), k) for k in range(parts)]
    children = []
    for start, end, radius, part in nodes:  # grows while it is read, level by level
        first = len(nodes)
        if end - start > LEAF and radius > 0:
            groups = cover(points[start:end], radius / 2)
            order = start + np.concatenate([group for group, _ in groups])
            points[start:end], owner[start:end] = points[order], owner[order]
            for group, reach in groups:
                nodes.append((start, start + len(group), reach, part))
                start += len(group)
        children.append((first, len(nodes)))
    start, end, radius, part = map(np.array, zip(*nodes, strict=True))
    child, last = map(np.array, zip(*children, strict=True))
    return Forest(points, owner, start, end, radius, child, last, part)


def spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``first[i]:last[i]``, one range after the other."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def assign(trees: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, part, entry) of runs of points that share their nearest entry; ties go to the lowest."""
    found, nodes = [], np.arange(len(books))
    while len(nodes):
        part, radius = trees.part[nodes], trees.radius[nodes]
        away = squares(trees.points[trees.start[nodes]][:, None], books[part])
        entry = away.argmin(1)
        away = np.sqrt(away)
        nearest = away[np.arange(len(nodes)), entry]
        away[np.arange(len(nodes)), entry] = np.inf
        # The margin is far above the rounding errors of the square roots.
        whole = (radius == 0) | (away.min(1) - nearest > 2 * radius + 1e-6 * (1 + nearest))
        found.append((trees.start[nodes[whole]], trees.end[nodes[whole]], part[whole], entry[whole]))
        nodes = nodes[~whole]
        leaves = nodes[trees.child[nodes] == trees.last[nodes]]
        at = spans(trees.start[leaves], trees.end[leaves])
        part = np.repeat(trees.part[leaves], trees.end[leaves] - trees.start[leaves])
        found.append((at, at + 1, part, squares(trees.points[at][:, None], books[part]).argmin(1)))
        nodes = spans(trees.child[nodes], trees.last[nodes])
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def subtree_sums(trees: Forest, books: np.ndarray) -> np.ndarray:
    """Per part and entry: the sums of the components nearest to it, then their number."""
    start, end, part, entry = assign(trees, books)
    running = np.zeros((len(trees.points) + 1, books.shape[2] + 1), np.int64)
    running[1:, :-1], running[1:, -1] = np.cumsum(trees.points, 0), np.arange(1, len(trees.points) + 1)
    sums = np.zeros((*books.shape[:2], running.shape[1]), np.int64)
    np.add.at(sums, (part, entry), running[end] - running[start])
    return sums


def codes_and_errors(trees: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes as (row, part), and each row's summed squared distance to its entries."""
    start, end, part, entry = assign(trees, books)
    at, sizes = spans(start, end), end - start
    part, entry = np.repeat(part, sizes), np.repeat(entry, sizes)
    rows = len(at) // len(books)
    codes, errors = np.zeros((rows, len(books)), np.uint8), np.zeros(rows, np.int64)
    codes[trees.owner[at], part] = entry
    np.add.at(errors, trees.owner[at], squares(trees.points[at], books[part, entry]))
    return codes, errors


def whole_numbers(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers, (part, row, component)."""
    column = column.cast(pa.list_(pa.float64()))
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
    width = len(values) // len(column)
    if not width or width % parts or (np.diff(column.offsets) != width).any():
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    if np.abs(values).max() > LARGEST:
        raise ValueError(f"components may not exceed {LARGEST // scale}")
    return np.ascontiguousarray(values.astype(np.int64).reshape(len(column), parts, -1).swapaxes(0, 1))


def saved_trees(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """One row for every few thousand vectors: their ids and trees."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TREE_ROWS):
                piece, packed = batch.slice(at, TREE_ROWS), io.BytesIO()
                trees = plant(whole_numbers(piece.column(1), parts, scale))
                np.savez(packed, **trees._replace(points=trees.points.astype(np.int32), owner=trees.owner.astype(np.int32))._asdict())
                yield pa.RecordBatch.from_arrays([pa.array([piece.column(0).to_pylist()], pa.list_(piece.column(0).type)),
                                                  pa.array([packed.getvalue()])], ["ids", "trees"])

    kind = vectors.schema["id"].dataType.simpleString()
    return materialize(vectors.mapInArrow(grow, f"ids array<{kind}>, trees binary"), "cover-trees")


def load_trees(packed: bytes) -> Forest:
    with np.load(io.BytesIO(packed)) as arrays:
        trees = Forest(**arrays)
    return trees._replace(points=trees.points.astype(np.int64))


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns (id, code, error) rows and the codebooks (part, entry, component).

    ``code`` has one byte per part, ``error`` the squared distance between the vector and what
    its code stands for, in units of ``1 / scale``.  Vectors that are null or hold a null, NaN or
    infinite component are left out.  The others need one common length; the job fails if they
    have several.  Codebooks start from the vectors with the smallest ids (of equal ids,
    the smallest vectors), so fewer vectors than ``entries`` give fewer entries.  Rows with
    null or repeated ids are coded one by one, an empty table gives no rows and no
    entries, and further columns are ignored.
    """
    limit = F.lit(float("inf"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    kept = vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    kind = vectors.schema[id_col].dataType.simpleString()
    coded = f"`{id_col}` {kind}, code binary, error bigint"
    if not first:
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64)
    books = whole_numbers(pa.array([r.vector for r in first]), parts, scale)
    trees = saved_trees(kept, parts, scale)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = sum(subtree_sums(load_trees(packed), books) for batch in batches for packed in batch.column(0).to_pylist())
            if not isinstance(sums, int):  # the task had trees
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "n"])

        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for r in trees.select("trees").mapInArrow(add_up, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
            sums.flat[r["at"]] = r.n
        books = np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                codes, errors = codes_and_errors(load_trees(packed), books)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array([c.tobytes() for c in codes]), pa.array(errors)],
                                                 [id_col, "code", "error"])

    return trees.mapInArrow(encode, coded), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding as eight 4-bit codes, with its error and that of all vectors of its label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    # The label travels with the id, so it needs no join.
    coded, books = compress_vectors(vectors.select(F.struct("vec_id", "label").alias("row"), "embedding"), "row")
    labelled = materialize(coded.select("row.*", "code", "error"), "vector-codes")
    totals = labelled.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return labelled.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
