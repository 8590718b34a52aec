"""Removal of passages that repeat across documents, by suffix automata of the first copies.

A passage counts as repeated from ``size`` words on.  Suffix automata of a whole
corpus fit no machine, so hashes first find where to look:

1. Every window of ``size`` words is hashed.  Tasks keep one row per window and
   batch, and exchange the rest by hash, which pairs each document with an
   earlier one (smaller id) that has the same window.
2. The earlier documents lend the passages that others repeat.  These passages
   form the reference, split by the document that lends.
3. For each lending document a suffix automaton is built and the borrowing
   passages are streamed through it.  Wherever the longest match that ends at a
   word has ``size`` words or more, the whole match is removed.  The automaton
   compares words, so equal hashes of different windows remove nothing.

Hashes, passages and spans travel as packed arrays.  The documents are shuffled
once and read for both the second and the last step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import Words, mix, split_words, text_slices, windows

LAST = (1 << 63) - 1  # stands for a null id
FLUSH_ROWS = 2_000_000  # windows that one task pairs up before it sends them

# Hashes travel with their low 48 bits.  The bucket comes from other bits, so buckets of
# any corpus hold few false pairs, and the automaton rejects those.
SENT = np.uint64((1 << 48) - 1)


class SuffixAutomaton:
    """All word runs of the passages added so far."""

    def __init__(self):
        self._next: list[dict] = [{}]
        self._link, self._length = [-1], [0]

    def add(self, passage: list[bytes]) -> None:
        last = 0
        for word in passage:
            last = self._extend(last, word)

    def _state(self, length: int, link: int, edges: dict) -> int:
        self._next.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached from ``state`` by ``word``, split off if it also holds longer runs."""
        target, length = self._next[state][word], self._length[state] + 1
        if self._length[target] == length:
            return target
        copy = self._state(length, self._link[target], self._next[target].copy())
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._next[last]:
            return self._split(last, word)
        new = self._state(self._length[last] + 1, 0, {})
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new
            last = self._link[last]
        if last >= 0:
            self._link[new] = self._split(last, word)
        return new

    def repeats(self, words: list[bytes], size: int) -> list[tuple[int, int]]:
        """Disjoint (start, end) spans covered by matches of at least ``size`` words."""
        spans: list[tuple[int, int]] = []
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state, length = self._next[state][word], length + 1
            if length >= size:
                start = end - length
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans


def _numbers(column: pa.ChunkedArray | pa.Array, kind: type = np.int64) -> np.ndarray:
    """The packed arrays of a binary column, one after the other."""
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in column] or [np.zeros(0, kind)])


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :6]


def _long(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The hashes that ``_short`` packed."""
    packed = _numbers(column, np.uint8).reshape(-1, 6)
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, :6] = packed
    return hashes.view(np.uint64).reshape(-1)


def _ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(LAST).to_numpy()


def _borrow(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, lender) of windows that a smaller document has too, and the first position of each window."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    lenders = docs[new][np.cumsum(new) - 1] if len(order) else docs
    taken = docs != lenders
    taken[1:] &= (docs[1:] != docs[:-1]) | new[1:]
    taken, lenders = order[taken], lenders[taken]
    back = np.argsort(taken)
    return taken[back], lenders[back], order[new]


def _send(target: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Pack the values for each target."""
    order = np.argsort(target, kind="stable")
    targets, first = np.unique(target[order], return_index=True)
    for to, a, b in zip(targets.tolist(), first, np.append(first, len(order))[1:], strict=True):
        yield to, [c[order[a:b]].tobytes() for c in columns]


def _batch(rows: list[tuple[int, list[bytes]]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([to for to, _ in rows], pa.int64()),
         *(pa.array([x[i] for _, x in rows], pa.binary()) for i in range(len(names) - 1))], names)


def _runs(mask: np.ndarray, *same: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last position of each run of set places between which ``same`` doesn't change."""
    at = np.flatnonzero(mask)
    if len(at):
        cut = np.diff(at) > 1
        for x in same:
            cut |= x[at[1:]] != x[at[:-1]]
        yield from zip(at[np.r_[True, cut]].tolist(), at[np.r_[cut, True]].tolist(), strict=True)


class _Exchange:
    """The steps between the shuffles; ``buckets`` is the number of packed groups in each."""

    def __init__(self, size: int, buckets: int):
        self.size, self.buckets = size, buckets

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send one row per window to the window's bucket, and known borrowings to the borrower's."""
        for batch in batches:
            ids, hashes, docs = _ids(batch.column(0)), [], []
            for begin, end, data, offsets in text_slices(batch.column(1)):
                found, first = windows(split_words(data, offsets), self.size)
                hashes.append(found)
                docs.append(np.repeat(ids[begin:end], np.diff(first)))
                if end == len(ids) or sum(map(len, hashes)) >= FLUSH_ROWS:
                    yield self._pair_up(np.concatenate(hashes), np.concatenate(docs))
                    hashes, docs = [], []

    def _pair_up(self, hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        bucket, hashes = (hashes >> np.uint64(32)) % np.uint64(self.buckets), hashes & SENT
        taken, lenders, first = _borrow(hashes, docs)
        first.sort()  # back to document order, so that a document's number is sent once for many windows
        out = []
        for to, (sent, owners) in _send(bucket[first], _short(hashes[first]), docs[first]):
            owners = np.frombuffer(owners, np.int64)
            change = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            out.append((to, [sent, owners[change].tobytes(), np.diff(change, append=len(owners)).astype(np.int32).tobytes(), None, None, None]))
        # However many documents have a window, its bucket gets one row per batch.
        for to, known in _send(docs[taken] % self.buckets, docs[taken], lenders, _short(hashes[taken])):
            out.append((to, [b"", b"", b"", *known]))
        return _batch(out, ["bucket", "hashes", "docs", "counts", "doc", "lender", "hash"])

    def pair(self, table: pa.Table) -> pa.Table:
        """Tell borrowing and lending documents about their shared windows."""
        hashes = _long(table["hashes"])
        docs = np.repeat(_numbers(table["docs"]), _numbers(table["counts"], np.int32))
        taken, lenders, _ = _borrow(hashes, docs)
        doc = np.concatenate([docs[taken], _numbers(table["doc"].drop_null())])
        lender = np.concatenate([lenders, _numbers(table["lender"].drop_null())])
        window = np.concatenate([hashes[taken], _long(table["hash"].drop_null())])
        # A lender gets a row with itself as lender.
        _, once = np.unique(mix(window) ^ lender.view(np.uint64), return_index=True)
        doc, lender, window = (np.concatenate(x) for x in (
            (doc, lender[once]), (lender, lender[once]), (window, window[once])))
        order = np.lexsort((lender, doc))  # long runs of equal numbers compress well
        doc, lender, window = doc[order], lender[order], window[order]
        return pa.Table.from_batches([_batch(list(_send(doc % self.buckets, doc, lender, _short(window))),
                                             ["bucket", "doc", "lender", "hash"])])

    def passages(self, docs: pa.Table, shared: pa.Table) -> pa.Table:
        """Cut borrowed and lent passages out of the texts of one bucket."""
        doc, lender, window = _numbers(shared["doc"]), _numbers(shared["lender"]), _long(shared["hash"])
        keys, ids = mix(window ^ mix(doc.view(np.uint64))), _ids(docs["id"])
        order = np.argsort(keys)
        order, lent = order[doc[order] != lender[order]], np.unique(keys[doc == lender])
        keys, lender = keys[order], lender[order]
        borrowed: dict[tuple[int, bytes], list[tuple[int, int]]] = defaultdict(list)
        out: list[tuple[int, bytes, list | None, list | None]] = []
        column = docs["text"].combine_chunks() if len(doc) else pa.array([], pa.string())
        for begin, end, data, offsets in text_slices(column):
            words = split_words(data, offsets)
            found, first = windows(words, self.size)
            rows = np.repeat(np.arange(begin, end), np.diff(first))
            key = mix((found & SENT) ^ mix(ids[rows].view(np.uint64)))
            word = np.arange(len(found)) - first[rows - begin] + words.first[rows - begin]
            for a, b in _runs(np.isin(key, lent), rows):
                out.append((int(ids[rows[a]]), self._text(words, word[a], word[b]), None, None))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                for a, b in _runs(keys[at] == key, rows, lender[at]):
                    borrowed[int(lender[at[a]]), self._text(words, word[a], word[b])].append(
                        (int(ids[rows[a]]), int(word[a] - words.first[rows[a] - begin])))
        out += [(owner, text, [d for d, _ in places], [at for _, at in places])
                for (owner, text), places in borrowed.items()]
        owners = np.array([x[0] for x in out], np.int64)
        return pa.table([pa.array(owners % self.buckets), pa.array(owners),
                         pa.array([x[1] for x in out], pa.binary()),
                         pa.array([x[2] for x in out], pa.list_(pa.int64())),
                         pa.array([x[3] for x in out], pa.list_(pa.int64()))],
                        names=["bucket", "lender", "passage", "docs", "starts"])

    def _text(self, words: Words, a: int, b: int) -> bytes:
        return words.data[words.starts[a]:words.ends[b + self.size - 1]].tobytes()

    def match(self, table: pa.Table) -> pa.Table:
        """Stream borrowed passages through the automaton of their lender."""
        groups: dict[int, tuple[set, list]] = defaultdict(lambda: (set(), []))
        for owner, passage, docs, starts in zip(*(table[c].to_pylist() for c in ("lender", "passage", "docs", "starts")),
                                                strict=True):
            if docs is None:
                groups[owner][0].add(passage)
            else:
                groups[owner][1].append((passage, docs, starts))
        doc, start, end = [], [], []
        for lent, borrowed in groups.values():  # bytes.split() knows exactly the six separators of words
            automaton = SuffixAutomaton()
            for passage in sorted(lent):
                automaton.add(passage.split())
            for passage, docs, starts in borrowed:
                for a, b in automaton.repeats(passage.split(), self.size):
                    doc += docs
                    start += [a + s for s in starts]
                    end += [b + s for s in starts]
        doc, start, end = (np.array(x, np.int64) for x in (doc, start, end))
        return pa.Table.from_batches([_batch(list(_send(doc % self.buckets, doc, start, end)),
                                             ["bucket", "doc", "start", "end"])])

    def remove(self, docs: pa.Table, spans: pa.Table) -> pa.Table:
        """Cut the matched spans out of the texts of one bucket."""
        doc, start, end = (_numbers(spans[c]) for c in ("doc", "start", "end"))
        order = np.argsort(doc, kind="stable")
        doc, start, end, ids = doc[order], start[order], end[order], _ids(docs["id"])
        lows, highs = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        n_words, n_removed, texts = [], [], []
        for begin, stop, data, offsets in text_slices(docs["text"].combine_chunks()):
            words = split_words(data, offsets)
            counts = np.diff(words.first)
            change = np.zeros(len(words.starts) + 1, np.int64)
            for i in range(begin, stop):
                a, b, at = lows[i], highs[i], words.first[i - begin]
                np.add.at(change, at + start[a:b], 1)
                np.add.at(change, at + end[a:b], -1)
            gone = np.cumsum(change[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])[words.first]
            drop = np.zeros(len(data) + 1, np.int8)
            # A removed word goes with the white space after it, up to the end of its text.
            after = np.append(words.starts[1:], len(data))
            after = np.minimum(after, np.repeat(offsets[1:], counts))
            np.add.at(drop, words.starts[gone], 1)
            np.add.at(drop, after[gone], -1)
            left = np.cumsum(drop[:-1], dtype=np.int8) == 0
            size = np.concatenate([[0], np.cumsum(left)])[offsets]
            data = data[left].tobytes()
            texts += [data[a:b].decode() for a, b in zip(size[:-1], size[1:], strict=True)]
            n_words.append(counts)
            n_removed.append(np.diff(total))
        join = lambda x: pa.array(np.concatenate([*x, np.zeros(0, np.int64)]), pa.int64())
        return pa.table([docs["rest"], join(n_words), join(n_removed), pa.array(texts, pa.string())],
                        names=["rest", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13,
                   bucket_bytes: int = 8 << 20) -> DataFrame:
    """Add n_words, n_removed and kept_text to every row.

    Removes each word that is part of ``size`` consecutive words which a document
    with a smaller id also has; repetition inside one document is left alone.  The
    rest of the text keeps its white space.  Ids are integers; a null id counts as
    the largest and a null text as empty.  Input columns with the names of added ones
    are replaced.  ``bucket_bytes`` of text meet in one group;
    raise it with the cluster's memory for very large inputs.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    rest = F.struct(*(F.col(c) for c in docs.columns if c != text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), rest.alias("rest"))
    total = texts.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    step = _Exchange(size, 1 + total // bucket_bytes)
    kind = texts.schema["rest"].dataType.simpleString()

    placed = texts.select(F.pmod(F.coalesce(F.col("id").cast("bigint"), F.lit(LAST)), F.lit(step.buckets)).alias("bucket"),
                          "id", "text", "rest").groupBy("bucket")
    shared = (texts.select("id", "text").mapInArrow(step.windows, "bucket bigint, hashes binary, docs binary, counts binary, "
                                             "doc binary, lender binary, hash binary")
              .groupBy("bucket").applyInArrow(lambda x: step.pair(x), "bucket bigint, doc binary, lender binary, hash binary"))
    spans = (placed.cogroup(shared.groupBy("bucket"))
             .applyInArrow(lambda x, y: step.passages(x, y), "bucket bigint, lender bigint, passage binary, docs array<bigint>, starts array<bigint>")
             .groupBy("bucket").applyInArrow(lambda x: step.match(x), "bucket bigint, doc binary, start binary, end binary"))
    found = placed.cogroup(spans.groupBy("bucket")).applyInArrow(
        lambda x, y: step.remove(x, y), f"rest {kind}, n_words bigint, n_removed bigint, kept_text string")
    return found.select("rest.*", "n_words", "n_removed", "kept_text")


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    words = F.regexp_replace(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
