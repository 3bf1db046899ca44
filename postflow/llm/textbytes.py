"""Texts of an Arrow batch as one byte array: words, lines and their hashes in numpy.

All functions work on many texts at once, whose bytes lie back to back, and never look at
single words in Python. White space is the space and the characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SMALL_SLICE = 1 << 20  # for work that needs many times the memory of its text
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_KEYS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Texts:
    """Texts number 0..n-1 with text i in data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: list[str | None]) -> Texts:
        return cls.column(pa.array(texts, pa.large_string()))

    @classmethod
    def column(cls, column: pa.Array) -> Texts:
        """The texts of an Arrow column; null counts as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
        """Runs of about `size` bytes, each with the number of its first text."""
        at = 0
        while at < len(self):
            end = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + size, "right")) - 1)
            offsets = self.offsets[at : end + 1]
            yield at, Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            at = end

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and text number of every word."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~SPACE[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = self.offsets[1:-1]
        first[edges] = inside[edges]
        last = inside[:-1] & (~inside[1:] | first[1:])
        starts = np.flatnonzero(first[:-1])
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.offsets[1:], starts, "right")

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and text number of every line; an empty text has one."""
        breaks = np.flatnonzero(self.data == 10)
        of = np.searchsorted(self.offsets[1:], breaks, "right")
        owner = np.concatenate([np.arange(len(self)), of])
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([self.offsets[1:], breaks])
        order = np.lexsort((starts, owner))
        return starts[order], np.sort(ends[np.lexsort((ends, owner))]), owner[order]


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a `text` column into runs of about `size` bytes, at least one row."""
    for batch in batches:
        for at, texts in Texts.column(batch.column("text")).cut(size):
            yield batch.slice(at, len(texts))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes with every output bit depending on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ascending, separate byte spans; an empty span hashes to mixed(0)."""
    lengths = ends - starts
    if not len(starts) or not lengths.any():
        return mixed(np.zeros(len(starts), np.uint64))
    begins = np.cumsum(lengths) - lengths
    inner = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    values = _BYTE_KEYS[data[inner + np.repeat(starts, lengths)]] * powers[inner]
    sums = np.zeros(len(starts), np.uint64)
    full = lengths > 0
    sums[full] = np.add.reduceat(values, begins[full])
    return mixed(sums + lengths.astype(np.uint64))


def totals(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of a byte-wise count over each span."""
    running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return running[ends] - running[starts]


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place] > 1
