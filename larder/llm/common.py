"""Helpers shared by the corpus operators: intermediate tables and text columns as bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from larder.session import stored

#: Bytes of text that one vectorised step works on; bounds a worker's memory whatever a batch holds.
BLOCK_BYTES = 1 << 19
#: Rows of a batch that are Python objects at the same time.
_ROWS = 256


def utf8_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, offsets, bytes)`` for consecutive runs of whole texts.

    ``bytes`` holds the UTF-8 of the run and ``offsets`` where each text starts in it, with
    the end as last entry. Nulls count as empty texts. A text above ``block_bytes`` comes alone.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def each_row(make: Callable, kind: pa.DataType, *columns: pa.Array) -> pa.Array:
    """``make(*row)`` of each row, for a few rows at a time, as whole batches of texts take much memory as Python objects."""
    parts = [pa.array([], kind)]
    for at in range(0, len(columns[0]), _ROWS):
        parts.append(pa.array([make(*row) for row in zip(*(c.slice(at, _ROWS).to_pylist() for c in columns))], kind))
    return pa.concat_arrays(parts)


#: Random odd multiplier and byte codes of the rolling hashes; any fixed values serve.
_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHash:
    """64-bit polynomial hashes of any byte ranges of one block, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, n)[:n], out=self._sums[1:])
        self._back = _powers(_INVERSE, n)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self._sums[end] - self._sums[start]) * self._back[start]
        return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space, and the text that each is in."""
    inside = ~_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


class HashTable:
    """Read-only map from 64-bit keys to row numbers by open addressing, looked up in bulk."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.uint64)
        self._bits = np.uint64(max(4, int(2 * len(keys) + 1).bit_length()))
        size = 1 << int(self._bits)
        self._keys, self._rows = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        slot, left = self._slot(keys), np.arange(len(keys), dtype=np.int32)
        while len(left):
            free = self._rows[slot] < 0
            self._rows[slot[free]] = left[free]
            done = self._rows[slot] == left
            self._keys[slot[done]] = keys[left[done]]
            slot, left = (slot[~done] + 1) & (size - 1), left[~done]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> (np.uint64(64) - self._bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it is absent."""
        slot = self._slot(keys)
        out = self._rows[slot]
        open_ = np.flatnonzero((out >= 0) & (self._keys[slot] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self._rows) - 1)
            out[open_] = self._rows[slot[open_]]
            open_ = open_[(out[open_] >= 0) & (self._keys[slot[open_]] != keys[open_])]
        return out
