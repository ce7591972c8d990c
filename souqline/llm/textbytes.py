"""Vectorised access to the words and bytes of Arrow string columns.

Texts arrive in tasks as Arrow batches.  Nothing here loops over documents or
words: a batch is one byte buffer with document offsets, words are found from a
white-space mask, and every word's 64-bit hash comes from one prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; the working arrays take about 40 times as much memory.
SLICE_BYTES = 1_000_000

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Everything but ASCII letters, digits and the bytes of other characters.
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``, kept for the next batch."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(16, int(n).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        _powers[base] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets of each text (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole documents of about ``limit`` bytes.

    Yields the rows, their bytes and their offsets.  A longer document makes a
    run of its own, so no text is ever cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = buffer_of(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, from one prefix sum over all of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= power_table(MULTIPLIER, len(data))
    np.cumsum(values, out=sums[1:])
    # An empty span at the end of the data has no power of its own, and needs none.
    return mix((sums[ends] - sums[starts]) * power_table(INVERSE, len(data) + 1)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, A-Z read as a-z, and the word offsets of each text.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form
    feed and carriage return; they never reach across two texts.  With
    ``letters_only`` ASCII punctuation separates words too.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~(_NOT_LETTER if letters_only else _SPACE)[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:n] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return span_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets).astype(np.int64)


class HashedKeys:
    """Positions of many 64-bit keys in a fixed table, by one or two memory reads each."""

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct; ``order`` puts columns kept beside them into table order."""
        self.shift = np.uint64(64 - max(4, len(keys).bit_length() + 1))
        slots = self._slot(keys.astype(np.uint64))
        self.order = np.argsort(slots, kind="stable")
        self.keys = np.append(keys.astype(np.uint64)[self.order], np.uint64(0))
        self.first = np.searchsorted(slots[self.order], np.arange((1 << (64 - int(self.shift))) + 1)).astype(np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(MULTIPLIER)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key in the table, or -1."""
        slots = self._slot(keys)
        at, end = self.first[slots], self.first[slots + np.uint64(1)]
        found = np.where((self.keys[at] == keys) & (at < end), at, -1)
        left = np.flatnonzero((found < 0) & (at + 1 < end))
        at, end = at[left] + 1, end[left]
        while len(left):
            hit = self.keys[at] == keys[left]
            found[left[hit]] = at[hit]
            more = ~hit & (at + 1 < end)
            left, at, end = left[more], at[more] + 1, end[more]
        return found
