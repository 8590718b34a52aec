"""Text quality by a factorisation machine over hashed words and structure statistics.

The score of a document is the logistic function of

    w0 + sum_i w_i x_i + 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2)

so all pairwise interactions cost time linear in the number of features.
Features are the document's words, hashed and weighted by their frequency, and
bucketed statistics: length, word length, share of capitals, digits, punctuation
and exclamation marks, share of distinct words, lines, and any numeric metadata
columns that the caller names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import split_words, text_slices

WORD_BITS = 16
BUCKETS = 32
METADATA = ("n_chars",)  # what the quality model knows of a document beside its text


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _sums(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return np.diff(total[bounds]).astype(float)


def features(column: pa.Array, metadata: Sequence[np.ndarray] = ()) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first entry of each row, feature ids, values) for slices of a text column."""
    for begin, end, data, offsets in text_slices(column):
        words = split_words(data, offsets)
        n = np.diff(words.first)
        rows = np.repeat(np.arange(end - begin), n)
        key = (rows.astype(np.uint64) << np.uint64(WORD_BITS)) | (words.hashes >> np.uint64(64 - WORD_BITS))
        key, count = np.unique(key, return_counts=True)
        rows, ids = (key >> np.uint64(WORD_BITS)).astype(np.int64), (key & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
        norm = np.sqrt(np.bincount(rows, count.astype(float) ** 2, end - begin))
        size, some = np.maximum(np.diff(offsets), 1), np.maximum(n, 1)
        letters = (data >= 65) & (data <= 90)
        marks = ((data >= 33) & (data <= 47)) | ((data >= 58) & (data <= 64)) | ((data >= 91) & (data <= 96))
        stats = [
            np.log2(n + 1.0), size / some, 30 * _sums(letters, offsets) / size,
            100 * _sums((data >= 48) & (data <= 57), offsets) / size, 60 * _sums(marks, offsets) / size,
            60 * _sums(data == 33, offsets) / size, 30 * np.bincount(rows, minlength=end - begin) / some,
            np.log2(_sums(data == 10, offsets) + 1),
            *(np.log2(np.abs(np.nan_to_num(x[begin:end])) + 1) for x in metadata)]
        for k, x in enumerate(stats):
            rows = np.append(rows, np.arange(end - begin))
            ids = np.append(ids, (1 << WORD_BITS) + k * BUCKETS + np.minimum(x, BUCKETS - 1).astype(np.int64))
        values = np.concatenate([count / norm[rows[:len(count)]], np.full(len(rows) - len(count), 0.5)])
        order = np.argsort(rows, kind="stable")
        yield np.searchsorted(rows[order], np.arange(end - begin + 1)), ids[order], values[order]


def raw_scores(model: Model, first: np.ndarray, ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each row, and its sums of factors (rows have at least one entry)."""
    vx = model.factors[ids] * values[:, None]
    sums = np.add.reduceat(vx, first[:-1])
    squares = np.add.reduceat((vx * vx).sum(axis=1), first[:-1])
    linear = np.add.reduceat(model.weights[ids] * values, first[:-1])
    return model.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2, sums


def fit(rows: Sequence[tuple[int, np.ndarray, np.ndarray]], n_metadata: int = 0, factors: int = 8,
        epochs: int = 8, batch: int = 256, rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> Model:
    """Train on (label, feature ids, values) rows by logistic loss with Adam steps."""
    rng = np.random.default_rng(seed)
    size = (1 << WORD_BITS) + (8 + n_metadata) * BUCKETS
    table = np.zeros((size, factors + 1))
    table[:, 1:] = rng.normal(0, 0.01, (size, factors))
    labels = np.array([r[0] for r in rows], float)
    share = min(max(labels.mean() if len(rows) else 0.5, 0.01), 0.99)
    bias = float(np.log(share / (1 - share)))
    mean, var, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            some = [rows[i] for i in order[at:at + batch]]
            n = np.array([len(r[1]) for r in some])
            first = np.concatenate([[0], np.cumsum(n)])
            ids, values = np.concatenate([r[1] for r in some]), np.concatenate([r[2] for r in some])
            odds, sums = raw_scores(Model(bias, table[:, 0], table[:, 1:]), first, ids, values)
            error = (1 / (1 + np.exp(-odds)) - labels[order[at:at + batch]]) / len(some)
            slope = np.repeat(error, n) * values
            pull = np.repeat(sums, n, axis=0) - table[ids, 1:] * values[:, None]
            grad = np.stack([np.bincount(ids, slope, size),
                             *(np.bincount(ids, slope * pull[:, f], size) for f in range(factors))], axis=1) + decay * table
            step += 1
            mean += 0.1 * (grad - mean)
            var += 0.001 * (grad * grad - var)
            table -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(var / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * float(error.sum())
    return Model(bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32))


def _numbers(batch: pa.RecordBatch, start: int) -> list[np.ndarray]:
    return [c.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns[start:]]


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          metadata: Sequence[str] = (), max_labels: int = 8000) -> Model:
    """Fit a model to documents with a 0/1 label.

    At most ``max_labels`` labels are used, chosen by the hash of their id, which
    bounds what the driver receives; their whole texts count.  Of rows that share an
    id one counts, that with the smallest text.  Null labels and ids are left out, and
    null metadata count as 0.  Without any labelled document every score is 0.5.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(id_col).agg(F.max(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_labels))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = [], []
            for first, i, x in features(batch.column(1), _numbers(batch, 2)):
                ids += [i[a:b].astype(np.int32) for a, b in zip(first[:-1], first[1:], strict=True)]
                values += [x[a:b].astype(np.float32) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a.tobytes() for a in ids], pa.binary()),
                 pa.array([a.tobytes() for a in values], pa.binary())], ["label", "ids", "values"])

    rows = (docs.select(id_col, text_col, *metadata).join(F.broadcast(chosen), id_col)
            .groupBy(id_col).agg(F.min(F.struct("_label", text_col, *metadata)).alias("row")).select("row.*")
            .mapInArrow(extract, "label int, ids binary, values binary").toArrow())
    found = sorted(zip(*(rows[c].to_pylist() for c in rows.column_names), strict=True))
    return fit([(label, np.frombuffer(i, np.int32), np.frombuffer(x, np.float32)) for label, i, x in found],
               len(metadata))


def score(docs: DataFrame, model: Model, text_col: str = "text", metadata: Sequence[str] = (),
          score_col: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row, null and empty texts included.

    The model (a few megabytes whatever the data) is sent to the tasks once.  An
    existing column named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_col)
    places = [docs.columns.index(c) for c in (text_col, *metadata)]

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = batch.select(places)
            odds = [raw_scores(shared.value, *x)[0] for x in features(used.column(0), _numbers(used, 1))]
            result = 1 / (1 + np.exp(-np.clip(np.concatenate([*odds, np.zeros(0)]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result, pa.float64())],
                                             [*batch.schema.names, score_col])

    return docs.mapInArrow(add_score, docs.withColumn(score_col, F.lit(0.0)).schema)


def held_out(id_col: str = "doc_id", folds: int = 5):
    """True for the documents whose labels are never learnt from: every fifth by CRC-32 of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds == 0


def train_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """The quality model, learnt from the labels that are not held out."""
    return train(docs, labels.where(~held_out()), "quality", metadata=METADATA)


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with held-out documents marked."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs.select("doc_id", "text", *METADATA), model, metadata=METADATA).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
