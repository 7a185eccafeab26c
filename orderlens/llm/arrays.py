"""Texts as flat numpy arrays, for work that looks at every byte or word.

A batch of texts is one array of UTF-8 bytes plus the offset at which each text
begins, taken from Arrow's own buffers. Rolling hashes use one running sum per
batch: the hash of any stretch of bytes is a difference of two sums, shifted
back by a power of the base, so its cost does not depend on the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True

BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 19


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``max_bytes`` of text each (one row at least)."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    part = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and len + 1 offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text
    (len + 1 values). A word is a run of non-blank bytes within one text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~BLANKS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.r_[False, inside[:-1]]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_tables: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` or more powers of the base and of its inverse."""
    if "powers" not in _tables or len(_tables["powers"][0]) < size:
        up, down = np.full(size, BASE), np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64)))
        up[0] = down[0] = 1
        _tables["powers"] = np.cumprod(up), np.cumprod(down)
    return _tables["powers"]


class RollingHash:
    """64-bit hashes of stretches of ``data``; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` bytes, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, which segment of ``offsets`` holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words, and the number before each text
    (len + 1 values). A shorter text has one shingle of all its words, one
    without words has none. The blanks between words do not count."""
    starts, ends, first = word_spans(data, offsets)
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    before = np.concatenate([[0], np.cumsum(count)])
    if not len(starts):
        return np.zeros(0, np.uint64), before
    word = RollingHash(data).spans(starts, ends)
    at = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], count)
    last = np.repeat(first[1:], count)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(words):
        hashes *= BASE
        hashes += np.where(at + k < last, word[np.minimum(at + k, len(word) - 1)], np.uint64(0))
    return mix(hashes), before


def grouped(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The groups of rows with equal values in ``column``, of rows sorted by it."""
    held: list[pa.RecordBatch] = []
    held_key = None

    def joined() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        keys = batch.column(batch.schema.get_field_index(column)).to_numpy()
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held_key != keys[start]:
                yield joined()
                held = []
            held.append(batch.slice(start, end - start))
            held_key = keys[start]
    if held:
        yield joined()
