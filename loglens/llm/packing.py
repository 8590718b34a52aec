"""Packing documents into training sequences: best fit inside groups, then up a tree.

Every group packs its own pieces best-fit decreasing.  Bins that are nearly full
are done.  The others become items of the next round, in which several groups
meet, until one group is left or a round no longer saves anything.  A group never
holds more than about ``group_items`` items, however many documents there are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.word_bpe import shared_encoder
from loglens.session import materialize


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Token pieces of at most ``length``: (id, piece, start, length, ids_crc32[, ids]).

    A document is the ids of its text (null: none) followed by ``end_id``.  Only
    longer documents are cut, and only their last piece may be shorter.  ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            row, piece, start, size, crc, packed = [], [], [], [], [], []
            for i, ids in enumerate(encoder.rows(batch.column(1))):
                data = np.append(ids, end_id).astype("<u4").tobytes()
                for j, at in enumerate(range(0, len(data), 4 * length)):
                    part = data[at:at + 4 * length]
                    row.append(i)
                    piece.append(j)
                    start.append(at // 4)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        packed.append(part)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, size, crc))]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(packed, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids binary" * with_ids)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in it) of each item, largest items first into the fullest bin with room."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, n_bins = 0, 0  # bit r of the mask: some bin has room for r more
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = mask >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            bins[i] = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
        else:
            left, bins[i] = capacity, n_bins
            n_bins += 1
        offsets[i] = capacity - left
        left -= size
        room[left].append(int(bins[i]))
        mask |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, slack: int = 16, group_items: int = 100_000,
         fan_in: int = 8) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` between 1 and ``capacity``.

    Sequences are gapless from offset 0.  Bins with at most ``slack`` free places
    take part in no further round.  An empty table stays empty.
    """
    def pack_group(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("unit")  # the result doesn't depend on the order of arrival
        bins, offsets = best_fit(items["size"].to_numpy(), capacity)
        first = items.groupby(bins)["unit"].transform("min")
        return pd.DataFrame({"unit": items["unit"], "bin": first, "shift": offsets})

    placed = materialize(pieces.withColumns({
        "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}), "pieces")
    columns = placed.columns
    groups = None
    while True:
        # A sequence holds at most `capacity` pieces, so no key is larger than that.
        units = placed.groupBy(F.col("sequence_id").alias("unit")).agg(F.sum("length").alias("size")).where(
            F.col("size") < capacity - slack)
        n = units.count()
        smallest = -(-n // group_items)
        groups = smallest if groups is None else max(smallest, -(-groups // fan_in))
        if n < 2:
            break
        moves = materialize(units.withColumn("group", F.pmod(F.xxhash64("unit"), F.lit(groups)))
                            .groupBy("group").applyInPandas(pack_group, "unit bigint, bin bigint, shift bigint"),
                            "packing-moves")
        placed = materialize(
            placed.join(moves, F.col("sequence_id") == F.col("unit"), "left")
            .withColumns({"sequence_id": F.coalesce("bin", "sequence_id"),
                          "offset": F.col("offset") + F.coalesce("shift", F.lit(0))})
            .select(columns), "packing-round")
        left = moves.select("bin").distinct().count()
        if groups == 1 or left > 0.999 * n:
            break
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """Place every document's tokens in sequences of at most ``length`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return pack(cut_documents(docs, tokenizer_file, length, with_ids=False), length)


def run_pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed into as few sequences of 2048 tokens as best fit finds."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
