"""Vector codes against plain Lloyd rounds over all vectors."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from loglens.llm import vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    """(codes, errors, codebooks) by comparing every vector with every entry."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    ints = np.array([[math.floor(scale * np.float64(np.float32(x))) for x in v] for _, v in kept]).reshape(len(kept), parts, -1)
    books = ints[:entries].swapaxes(0, 1).copy()
    nearest = lambda: ((ints[:, :, None] - books) ** 2).sum(3)
    for _ in range(rounds):
        codes = nearest().argmin(2)
        for k in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, k] == e).any():
                    books[k, e] = ints[codes[:, k] == e, k].sum(0) // (codes[:, k] == e).sum()
    away = nearest()
    return {i: (bytes(away[n].argmin(1).tolist()), int(away[n].min(1).sum())) for n, (i, _) in enumerate(kept)}, books


def made_up(n, seed=1, width=16):
    """Clustered vectors with ties, copies and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, [0.5] * width) for i in range(n // 2)]  # a vector that many rows share
    rows += [(2 * n, None), (2 * n + 1, [None] + [0.0] * (width - 1)), (2 * n + 2, [math.nan] * width), (2 * n + 3, [math.inf] * width)]
    return rows + [(-1, [float(i % 3) for i in range(width)]), (-2, [float(i % 3) for i in range(width)])]


@pytest.mark.parametrize("n", [3, 40, 700])
def test_codes_equal_plain_rounds(spark, n):
    rows = made_up(n)
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<float>, code string").repartition(3)
    coded, books = vector_codes.compress_vectors(table)
    want, want_books = plain_codes(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want and (books == want_books).all()


def test_trees_cover_their_points():
    vectors = np.random.default_rng(2).integers(-900, 900, (3, 500, 4))
    trees = vector_codes.plant(vectors)
    for k in range(3):
        mine = trees.part[:, None] == k
        assert mine.any() and sorted(trees.owner[k * 500:(k + 1) * 500]) == list(range(500))
    for start, end, radius, child, last in zip(trees.start, trees.end, trees.radius, trees.child, trees.last, strict=True):
        assert vector_codes.squares(trees.points[start:end], trees.points[start]).max() <= radius ** 2 + 1e-6
        assert child == last or (trees.start[child], trees.end[last - 1]) == (start, end)


def test_empty_and_uneven_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None)], schema))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="one length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 16)], schema))[0].collect()


def test_query_adds_up_errors_by_label(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want, books = plain_codes([(r.vec_id, r.embedding) for r in table])
    label = {r.vec_id: r.label for r in table}
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    got = vector_codes.run_vector_codes(spark, folder).collect()
    assert {r.vec_id: (bytes.fromhex(r.code), r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {digest}
    assert all(r.label_error == sum(e for i, (_, e) in want.items() if label[i] == label[r.vec_id]) for r in got)
