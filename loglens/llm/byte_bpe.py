"""Byte-level BPE over texts of any length, as a tree reduction.

A text is halved until the parts are short, the parts are encoded, and
neighbours are joined on the way up.  Joining re-encodes only a window around
the cut.  The split pattern never matches across the point where white space
follows another character, whatever stands elsewhere, so tokens before the last
such point left of the cut and after the first one right of it cannot change.
The window doubles until it holds both points.  Decoding joins the bytes of
the parts in the same tree.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_STABLE = re.compile(r"(?<=\w)[ \n]")


class ByteBpe:
    """Encoder and decoder for one rank file; special tokens are ordinary text."""

    def __init__(self, ranks: bytes, leaf: int = 1 << 16):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._leaf = leaf

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return self._plain(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """The ids of ``left + right`` from those of both parts."""
        size, start = 64, None
        while start is None:
            found = [m.start() for m in _STABLE.finditer(left, max(0, len(left) - size))]
            start = found[-1] if found else 0 if size >= len(left) else None
            size *= 2
        size, end = 64, None
        while end is None:
            found = _STABLE.search(right, 0, size)
            end = found.start() if found else len(right) if size >= len(right) else None
            size *= 2
        before = len(left_ids) - len(self._plain(left[start:]))
        after = len(self._plain(right[:end]))
        return np.concatenate([left_ids[:before], self._plain(left[start:] + right[:end]), right_ids[after:]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.cache
def shared_bpe(ranks: bytes) -> ByteBpe:
    """One encoder per worker process."""
    return ByteBpe(ranks)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256[, ids]) per row; a null text counts as empty.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, whose
    digest is ``ids_sha256``; ``decoded_sha256`` is the digest of the bytes that they
    decode to.  The rank file (under a megabyte) is read once and sent with the tasks.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(ranks)
        for batch in batches:
            packed, counts, decoded = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                packed.append(ids.astype("<u4").tobytes())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                if not with_ids:
                    packed[-1] = hashlib.sha256(packed[-1]).hexdigest()
            digests = [hashlib.sha256(x).hexdigest() for x in packed] if with_ids else packed
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                       pa.array(decoded, pa.string())]
            names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(packed, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + ", ids binary" * with_ids)


def run_byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"),
                        with_ids=False)
