"""Words of many texts at once, found and hashed with numpy on their UTF-8 bytes.

A word is a run of bytes other than ASCII white space, so it never splits a
character. Every run of bytes gets a 64-bit polynomial hash from one running
sum over the buffer, independent of where the run stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SLICE_TEXTS = 4096
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Some whole texts in one buffer. ``bounds`` holds where each text starts,
    and the end; ``first`` is the first text's row in its batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        size = 1 << max(10, int(len(self.data)).bit_length())
        self._up, self._down = _powers(size)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * self._up[:len(self.data)], out=sums[1:])
        self._sums = sums
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~WHITE[self.data]
        border = np.zeros(len(self.data) + 1, bool)
        border[self.bounds] = True
        before, after = inside[:-1], inside[1:]
        self.start = np.flatnonzero(after & (~before | border))
        self.end = np.flatnonzero(before & (~after | border))
        self.count = np.diff(np.searchsorted(self.start, self.bounds))
        self.text_of = np.repeat(np.arange(len(self.count)), self.count)
        self.hash = self.hash_of(self.start, self.end)

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``n`` words within one text."""
        last = len(self.hash) - n + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = self.hash[:last].copy()
        for i in range(1, n):
            h = h * np.uint64(_BASE) + self.hash[i:last + i]
        at = np.flatnonzero(self.text_of[:last] == self.text_of[n - 1:])
        return at, mix(h[at])

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts of exactly ``n`` words, and a hash of their whole sequence."""
        texts = np.flatnonzero(self.count == n)
        first = (np.cumsum(self.count) - self.count)[texts]
        h = self.hash[first]
        for i in range(1, n):
            h = h * np.uint64(_BASE) + self.hash[first + i]
        return texts, mix(h)

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return np.diff(total[self.bounds])


def scan(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Texts]:
    """The texts of a column, NULL as empty, in slices of whole texts that keep
    memory bounded; only a single longer text makes a larger slice."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, first + SLICE_TEXTS, len(column))
        part = data[offsets[first]:offsets[last]]
        yield Texts(first, LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first])
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def later(keys: np.ndarray) -> np.ndarray:
    """Whether each key has occurred before."""
    out = np.zeros(len(keys), bool)
    among = np.flatnonzero(repeated(keys))
    order = among[np.argsort(keys[among], kind="stable")]
    out[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return out
