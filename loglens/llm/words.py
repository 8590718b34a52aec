"""Words, word hashes and word windows of whole Arrow batches of texts, without a loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are taken in slices of about two megabytes, so
memory depends on the slice (or on the longest single text), not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[97:123] = _MARK[list(b".,;:!?")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Powers of the base and of its inverse, grown to the longest slice seen by this process.
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """The words of some consecutive rows; ``first[i]:first[i + 1]`` are those of row i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        ones = np.ones(max(n, SLICE_BYTES), np.uint64)
        up, down = ones.copy(), ones
        up[1:], down[1:] = _BASE, _INVERSE
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them) of slices; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, marks: bool = False) -> Words:
    """Find and hash the words of the rows that ``offsets`` cuts ``data`` into.

    ``lower`` lower-cases A-Z first; ``marks`` lets a word also end between one of
    a-z and one of .,;:!? after it.
    """
    if lower:
        data = _LOWER[data]
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = edges[edges > 0]
    stops[edges - 1] = inside[edges - 1]
    if marks:
        cut = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]])
        stops[cut] = begins[cut + 1] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    # In place: at eight bytes per byte of text, every further copy counts.
    terms = sums[1:]
    terms[:] = data
    terms += np.uint64(1)
    terms *= up[:len(data)]
    np.cumsum(terms, out=terms)
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one row, and their first index per row.

    Window j of row i starts at the row's word j.
    """
    counts = np.diff(words.first)
    kept = np.maximum(counts - size + 1, 0)
    first = np.zeros(len(kept) + 1, np.int64)
    np.cumsum(kept, out=first[1:])
    total = len(words.hashes) - size + 1
    if total <= 0:
        return np.zeros(0, np.uint64), first
    rolled = words.hashes[:total].copy()
    for j in range(1, size):
        rolled *= _STEP
        rolled += words.hashes[j:total + j]
    at = np.repeat(words.first[:-1] - first[:-1], kept) + np.arange(first[-1])
    return mix(rolled[at]), first


def distinct_per_row(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of every row."""
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
