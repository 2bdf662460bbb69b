"""Helpers for text columns inside Arrow tasks: bounded slices, words as hash arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_WORD_BYTE = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _WORD_BYTE[_low:_high + 1] = True

# Every byte but space, tab and line breaks: words as white space separates them.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches so that each holds at most `max_bytes` of `column`, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    data: np.ndarray     # bytes of the texts, back to back
    bounds: np.ndarray   # where each text starts in data, and the end of the last
    start: np.ndarray    # first byte of each word
    end: np.ndarray      # byte after each word
    row: np.ndarray      # which text the word stands in
    hash: np.ndarray     # 64-bit hash of the word's bytes

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.bounds) - 1)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of `size` words within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _STEP + self.hash[k:k + n]
        whole = self.row[:n] == self.row[size - 1:]
        return mix(total[whole]), self.row[:n][whole]


def words(column: pa.Array, lower: bool = True, word_bytes: np.ndarray = _WORD_BYTE) -> Words:
    """Split texts into words and hash each one, with array operations only.

    A word is a run of bytes that `word_bytes` marks; by default letters, digits and non-ASCII bytes.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = bounds[1:-1]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    at = edge[edge < len(data)]
    first[at] = inside[1:-1][at]
    at = edge[edge > 0] - 1
    last[at] = inside[1:-1][at]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    if not len(start):
        return Words(data, bounds, start, end, row, np.empty(0, np.uint64))
    length = end - start
    place = np.flatnonzero(inside[1:-1])
    first_of = np.cumsum(length) - length
    offset = np.arange(len(place)) - np.repeat(first_of, length)
    power = np.full(int(length.max()), 0x100000001B3, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    value = (data[place].astype(np.uint64) + np.uint64(1)) * power[offset]
    return Words(data, bounds, start, end, row, mix(np.add.reduceat(value, first_of)))
