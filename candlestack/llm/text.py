"""Texts as byte arrays: the vectorised helpers the corpus operators share.

Spark hands a task Arrow batches; the helpers view a string column as one byte
buffer with row boundaries and find and hash words without making a Python
object per word. Words are runs of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Texts:
    """Some rows' texts: ``data`` holds their UTF-8 bytes one after another and
    row ``i`` is ``data[bounds[i]:bounds[i + 1]]``. A null text is empty."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z lower-cased."""
        return Texts(_LOWER[self.data], self.bounds)

    def one(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """The words of some texts in order: byte positions, and the row of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """View a string column as bytes; nulls become empty texts."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into row ranges of at most ``limit`` bytes of text (one
    row at least), so that a task's temporary arrays stay small."""
    for batch in batches:
        texts = texts_of(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(texts.bounds, texts.bounds[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            b = texts.bounds[first : last + 1]
            yield batch.slice(first, last - first), Texts(texts.data[b[0] : b[-1]], b - b[0])
            first = last


def find_words(texts: Texts) -> Words:
    """All words of all rows; a word never crosses a row's end."""
    if not len(texts.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    solid = ~_SPACE[texts.data]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    full = np.diff(texts.bounds) > 0
    first, last = texts.bounds[:-1][full], texts.bounds[1:][full] - 1
    starts[first] = solid[first]
    ends[last] = solid[last]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(texts.bounds, start, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n; up to a slice's length they are kept."""
    if not n:
        return np.zeros(0, np.uint64)
    if len(_powers.get(base, ())) < n:
        out = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        out[0] = 1
        np.multiply.accumulate(out, out=out)
        if n > SLICE_BYTES + 1:
            return out
        _powers[base] = out
    return _powers[base][:n]


class SpanHasher:
    """64-bit hashes of any byte spans of one buffer, each in constant time.

    A span's hash is a polynomial in its bytes, taken from running sums, so
    equal spans hash alike wherever they stand."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=self._sums[1:])
        self._shift = powers(_INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._shift[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has so many."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._shift[:n])


def row_slices(row: np.ndarray, n: int) -> np.ndarray:
    """Where each row's entries begin in an array sorted by row (n + 1 bounds)."""
    return np.searchsorted(row, np.arange(n + 1))


class Positions:
    """Finds 64-bit keys in a sorted array without duplicates, by a hash table
    that settles most of them in one step."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        bits = max(8, int(len(keys)).bit_length() + 1)
        self._shift = np.uint64(64 - bits)
        self._table = np.zeros(1 << bits, np.int32)
        self._table[(mix(keys) >> self._shift).astype(np.int64)] = np.arange(len(keys))

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key; all of them must be there."""
        at = np.empty(len(wanted), np.int32)
        for i in range(0, len(wanted), 1 << 20):  # the hashes of all would take several times the keys' memory
            at[i : i + (1 << 20)] = self._table[(mix(wanted[i : i + (1 << 20)]) >> self._shift).astype(np.int64)]
        wrong = np.flatnonzero(self._keys[at] != wanted)
        at[wrong] = np.searchsorted(self._keys, wanted[wrong])
        return at


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))
