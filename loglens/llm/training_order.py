"""Token sequences in a random but reproducible training order, in files for sequential reading.

Documents become sequences of equal length.  A keyed Feistel network permutes the
sequence numbers: it permutes a power of four, and numbers that land beyond the
last sequence are permuted again until they fall inside.  So every sequence gets
its own slot without any table of random numbers.  Slots are cut into ranges, and
each range is written as one file in which slot s starts at a fixed place.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.files import shared_folder
from loglens.llm.word_bpe import shared_encoder
from loglens.llm.words import mix
from loglens.session import discard, file_system, materialize, run_dir

TYPE = np.dtype("<u2")
SETTINGS = "settings.json"


def permute(numbers: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """Map 0..n-1 one-to-one onto itself."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def narrow(ids: np.ndarray) -> np.ndarray:
    """Ids as they are stored; one that doesn't fit fails the job instead of turning into another."""
    if len(ids) and ids.max() > np.iinfo(TYPE).max:
        raise ValueError(f"token id {ids.max()} doesn't fit into {8 * TYPE.itemsize} bits")
    return ids.astype(TYPE)


def make_sequences(docs: DataFrame, tokenizer_file: str, length: int, end_id: int, text_col: str) -> DataFrame:
    """(part, row, ids) with compressed ids; every task fills up its last sequence with ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        rest, row = np.zeros(0, TYPE), 0

        def cut(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal row
            packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in ids.reshape(-1, length)]
            row += len(packed)
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(packed), pa.int32()), pa.array(range(row - len(packed), row), pa.int64()),
                 pa.array(packed, pa.binary())], ["part", "row", "ids"])

        for batch in batches:
            parts = [rest]
            for ids in encoder.rows(batch.column(0)):
                parts += [narrow(ids), narrow(np.array([end_id]))]
            ids = np.concatenate(parts)
            whole = len(ids) // length * length
            rest = ids[whole:]
            yield cut(ids[:whole])
        if len(rest):
            yield cut(np.append(rest, np.full(length - len(rest), end_id, TYPE)))

    return docs.select(text_col).mapInArrow(fill, "part int, row bigint, ids binary")


def keep_settings(folder: str, settings: dict[str, int]) -> None:
    """Save what the shards of a folder depend on; refuse a later call that differs in it."""
    store = shared_folder(folder)
    if store.get_file_info(SETTINGS).is_file:
        with store.open_input_file(SETTINGS) as file:
            before = json.loads(file.read())
        if changed := [name for name in settings if settings[name] != before.get(name)]:
            raise ValueError(f"{folder} was written with other values of {', '.join(changed)}; take a new folder")
    elif store.get_file_info(fs.FileSelector("")):
        raise ValueError(f"{folder} has files, but not the settings that they were written with")
    else:
        unfinished = f"part-{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as file:
            file.write(json.dumps(settings).encode())
        store.move(unfinished, SETTINGS)


def text_fingerprint(docs: DataFrame, text_col: str) -> list[int]:
    """Numbers that change with the texts, but not with their order."""
    code = F.xxhash64(F.coalesce(text_col, F.lit("")))
    return [n or 0 for n in docs.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftrightunsigned(code, 32))).first()]


def keep_sequences(sequences: DataFrame, folder: str) -> DataFrame:
    """The sequences saved in ``folder``; the first call saves them.

    Where texts are cut depends on how Spark deals them to tasks, so sequences made again
    could have other numbers than those in the shards already written.
    """
    spark, root = sequences.sparkSession, f"file://{folder}" if folder.startswith("/") else folder
    files, saved = file_system(spark, f"{root}/sequences")
    if not files.exists(saved):
        # The table gets its name when it is complete.
        unfinished = f"{root}/_{uuid.uuid4().hex}"
        sequences.write.parquet(unfinished)
        files.rename(file_system(spark, unfinished)[1], saved)
    return spark.read.schema(sequences.schema).parquet(f"{root}/sequences")


def write_training_order(docs: DataFrame, tokenizer_file: str, folder: str, text_col: str = "text",
                         length: int = 2048, end_id: int = 0, key: int = 1, per_shard: int = 8192) -> DataFrame:
    """Write all texts as token shards in training order; return one row per sequence.

    Rows: slot, shard, position (bytes into ``shard-NNNNNN.bin``), ids_crc32.  A text is
    its ids and then ``end_id``; a null text counts as empty, and an empty table
    gives no shard.  Ids are little-endian unsigned 16-bit integers, so the
    vocabulary may have 65,536 entries; a larger id fails the job.  A shard appears under its name only when it is complete, and a shard
    that is already there is left as it is, so a repeated call with the same
    arguments goes on where the last one stopped, on any number of cores.  For that, the
    numbered sequences stay in ``sequences`` below the folder.  A call with other texts, another
    tokenizer or other settings than the first one on the folder is refused.  Further columns
    are ignored.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = zlib.crc32(file.read())
    keep_settings(folder, {"texts": text_fingerprint(docs, text_col), "tokenizer": tokenizer, "length": length,
                           "end_id": end_id, "key": key, "per_shard": per_shard})
    sequences = keep_sequences(make_sequences(docs, tokenizer_file, length, end_id, text_col), folder)
    sizes = sequences.groupBy("part").agg(F.count("*").alias("size"))
    # One row per task of the step before.
    starts = materialize(sizes.select("part", "size", (
        F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start")), "sequence-starts")
    n = starts.agg(F.sum("size")).first()[0] or 0

    @F.pandas_udf("bigint")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, shard, file, name = shared_folder(folder), None, None, None

        def finish() -> None:
            if file is not None:
                file.close()
                store.move(name, f"shard-{shard:06}.bin")

        for batch in batches:
            sums = []
            for at, slot, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != shard:
                    finish()
                    shard, name, file = at, f"part-{uuid.uuid4().hex}", None
                    if not store.get_file_info(f"shard-{shard:06}.bin").is_file:
                        file = store.open_output_stream(name)
                ids = pa.decompress(packed, length * TYPE.itemsize, "zstd", asbytes=True)
                sums.append(zlib.crc32(ids))
                if file is not None:
                    file.write(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(0),
                 pa.array([s % per_shard * length * TYPE.itemsize for s in batch.column(1).to_pylist()], pa.int64()),
                 pa.array(sums, pa.int64())], ["slot", "shard", "position", "ids_crc32"])
        finish()

    placed = (sequences.join(F.broadcast(starts), "part")
              .select(slot_of(F.col("start") + F.col("row")).alias("slot"), "ids")
              .select(F.floor(F.col("slot") / per_shard).alias("shard"), "slot", "ids"))
    # Every shard is a task of its own.
    written = materialize(placed.repartitionById(max(1, -(-n // per_shard)), F.col("shard").cast("int")).sortWithinPartitions("slot").mapInArrow(
        write, "slot bigint, shard bigint, position bigint, ids_crc32 bigint"), "training-order")
    discard(starts)
    return written


def read_slots(folder: str, start: int, count: int, length: int = 2048, per_shard: int = 8192) -> Iterator[np.ndarray]:
    """The sequences of slots start, start + 1, ..., as a trainer reads them; ends with the data."""
    store, stride = shared_folder(folder), length * TYPE.itemsize
    while count > 0:
        name = f"shard-{start // per_shard:06}.bin"
        if not store.get_file_info(name).is_file:
            return
        with store.open_input_file(name) as file:
            file.seek(start % per_shard * stride)
            for _ in range(min(count, per_shard - start % per_shard)):
                ids = file.read(stride)
                if not ids:
                    return
                yield np.frombuffer(ids, TYPE)
                start, count = start + 1, count - 1


def run_training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents in training order and list every sequence with its slot."""
    return write_training_order(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                run_dir(spark, "training-order"))
