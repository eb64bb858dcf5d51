"""Words of many texts at once, as NumPy arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Those are single bytes in UTF-8, so words are found on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
# Keeps the first n of eight little-endian bytes.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each (one row at least)."""
    column = batch.column(text)
    if not len(column):
        return
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = max(first + 1, last)
        yield batch.slice(first, last - first)
        first = last


@dataclass(frozen=True)
class Words:
    """Words of a column of texts: ``data[start:end]`` are a word's bytes, ``row`` its text's row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray  # per row and one beyond: index of its first word

    @property
    def position(self) -> np.ndarray:
        """Each word's index within its own text."""
        return np.arange(len(self.row)) - self.first[self.row]


def words_of(texts: pa.Array, blanks: np.ndarray = BLANKS) -> Words:
    """Find the words of every text, which end at the bytes that ``blanks`` marks; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]: offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~blanks[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][filled]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(n), np.diff(first))
    return Words(data, start, end, row, first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word, taken eight bytes at a time over all words together."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    at, left = words.start, words.end - words.start
    out = mix(left.astype(np.uint64) * _ODD[0] ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
    live = np.flatnonzero(left > 8)
    at, left = at[live], left[live]
    while len(live):
        at, left = at + 8, left - 8
        out[live] = mix(out[live] * _ODD[0] ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more], left[more]
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by its first word; runs may cross texts."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = out * _ODD[0] + hashes[k: k + n]
    return mix(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Indexes of the words that start a run of ``size`` words within one text."""
    n = max(0, len(words.row) - size + 1)
    return np.flatnonzero(words.row[:n] == words.row[size - 1: size - 1 + n])
