"""Token ids of whole Arrow batches by a tokenizer that never merges across white space.

Such a tokenizer gives a word the same ids wherever it stands, so each distinct
word is encoded once per task and looked up afterwards.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loglens.llm.words import Words, split_words, text_slices


class WordEncoder:
    """Encodes batches of texts; the words known so far are bounded by ``max_words``."""

    def __init__(self, tokenizer: str, max_words: int = 3_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        (self._mark,) = self._encode("\0")
        self._max = max_words
        self._forget()

    def _forget(self) -> None:
        self._keys, self._at, self._n = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, which: np.ndarray, words: Words) -> None:
        data = words.data.tobytes()
        texts = [data[a:b] for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist(), strict=True)]
        # A mark between words tells their ids apart; a word that holds the mark itself is encoded alone.
        plain = np.fromiter((b"\0" not in text for text in texts), bool, len(texts))
        n, parts = np.zeros(len(texts), np.int64), []
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        for i in range(0, int(plain.sum()), 4096):
            some = order[i:min(i + 4096, int(plain.sum()))]
            joined = b" \0 ".join([*(texts[j] for j in some.tolist()), b""]).decode()
            ids = np.array(self._encode(joined), np.uint32)
            ends = np.flatnonzero(ids == self._mark)
            n[some] = np.diff(ends, prepend=-1) - 1
            parts.append(ids[ids != self._mark])
        for j in np.flatnonzero(~plain).tolist():
            parts.append(np.array(self._encode(texts[j].decode()), np.uint32))
            n[j] = len(parts[-1])
        at = np.zeros(len(texts), np.int64)
        at[order] = len(self._ids) + np.cumsum(n[order]) - n[order]
        self._ids = np.concatenate([self._ids, *parts])
        place = np.searchsorted(self._keys, keys)
        self._keys, self._at, self._n = (np.insert(a, place, b) for a, b in (
            (self._keys, keys), (self._at, at), (self._n, n)))

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and the first one of each row."""
        keys, which, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._max:
            self._forget()
        new = ~np.isin(keys, self._keys, assume_unique=True)
        if new.any():
            self._learn(keys[new], which[new], words)
        at = np.searchsorted(self._keys, keys)[back]
        n, total = self._n[at], np.zeros(len(back) + 1, np.int64)
        np.cumsum(n, out=total[1:])
        flat = np.repeat(self._at[at] - total[:-1], n)
        flat += np.arange(total[-1])
        return self._ids[flat], total[words.first]

    def rows(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column in turn; null counts as empty."""
        for _, _, data, offsets in text_slices(column):
            ids, first = self.ids(split_words(data, offsets, lower=True, marks=True))
            for a, b in zip(first[:-1], first[1:], strict=True):
                yield ids[a:b]


@functools.cache
def shared_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process, so later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)
