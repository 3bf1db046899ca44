"""A compact file format for token ids: adaptive context mixing and range coding in blocks.

Every block starts from an empty model, carries a checksum, and can be read by itself. Within
a block the ids are cut into many equal streams that are coded side by side, one id of each
stream at a time, while all streams teach one model. That makes the coder's arithmetic numpy
arithmetic.

The model mixes three predictions. The order-2 and order-1 contexts each foresee the id that
followed them last, and order 0 has the frequency of every id. How much of the range the two
guesses get depends on how often guesses with the same record were right in this block.

Layout of a block, all numbers little-endian: MAGIC, then as 32-bit numbers the documents, the
ids, the streams, and the CRC-32 of the rest; then each document's id count, each stream's
length in words, and the streams, all in words of 32 bits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"idc2"
HEADER = struct.Struct("<4s4I")
STREAMS, SHORTEST = 8192, 64
CONTEXTS = 1 << 18
RENEWED = 4  # steps for which the cumulated frequencies last
_WORD, _LEAST = np.uint64(32), np.uint64(1 << 32)
_SCALE_BITS = np.uint64(16)
_SCALE = 1 << 16
_RECORD = 4  # a guess's record: 0 (none yet) to 3


class DamagedBlock(ValueError):
    """A block whose bytes do not match its checksum or header."""


class _Model:
    """Predictions for the next id of every stream."""

    def __init__(self, streams: int, alphabet: int) -> None:
        self.newest = np.zeros(streams, np.int64)
        self.before = np.zeros(streams, np.int64)
        # The guess of every order-2, then order-1 context, times _RECORD, plus its record.
        self.known = np.zeros(CONTEXTS + alphabet, np.int32)
        self.tally = np.ones((_RECORD * _RECORD, 3))
        self.counts = np.ones(alphabet, np.int64)
        self.cumulated = np.arange(alphabet + 1, dtype=np.uint32)
        self.recent: list[np.ndarray] = []

    def predict(self) -> None:
        """Set the guesses, their shares of the range and the cumulated frequencies."""
        mixed = (self.before * 0x9E3779B1 + self.newest * 0x85EBCA77 >> 7) & (CONTEXTS - 1)
        self.context = np.concatenate([mixed, self.newest + CONTEXTS])
        self.held = _at(self.known, self.context)
        self.guesses = (self.held >> 2).reshape(2, -1)
        records = (self.held & 3).reshape(2, -1)
        self.state = (records[0] * _RECORD + records[1]).astype(np.int64)
        ends = np.cumsum(self.tally, 1)
        shares = np.zeros((4, len(ends)), np.uint64)
        shares[1:] = (ends / ends[:, 2:] * (_SCALE - 3)).astype(np.int64).T + np.arange(1, 4)[:, None]
        self.shares = shares.ravel()
        if len(self.recent) == RENEWED:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=len(self.counts)) * 24
            self.cumulated[1:] = np.cumsum(self.counts)
            self.recent = []

    def way(self, ids: np.ndarray) -> np.ndarray:
        """0 if the order-2 guess is right, 1 if the order-1 guess is, else 2."""
        wrong = self.guesses != ids
        return wrong[0].astype(np.int64) + (wrong[0] & wrong[1])

    def share(self, way: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each stream's way, in parts of _SCALE."""
        at = way * len(self.tally) + self.state
        start = _at(self.shares, at)
        return start, _at(self.shares, at + len(self.tally)) - start

    def frequency(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id, in parts of the sum of all frequencies."""
        start = _at(self.cumulated, ids)
        return start, _at(self.cumulated, ids + 1) - start

    def learn(self, ids: np.ndarray, way: np.ndarray) -> None:
        """Take in the next id of every stream."""
        self.tally += np.bincount(self.state * 3 + way, minlength=self.tally.size).reshape(self.tally.shape)
        # A right guess improves its record; a wrong one spoils it, or gives way if it was poor.
        # Sums and products, as numpy chooses between two arrays much more slowly.
        fresh = np.tile(ids * _RECORD, 2)
        record = self.held - fresh
        right = record.view(np.uint32) < _RECORD
        good = (self.held & 2).astype(bool)
        change = 1 - (record == _RECORD - 1).view(np.int8) - 2 * (good & ~right).view(np.int8)
        self.known[self.context] = fresh + record * (right | good) + change
        self.recent.append(ids)
        self.before, self.newest = self.newest, ids.astype(np.int64)


def _at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """table[places] for places inside the table, without numpy's slower check of them."""
    return table.take(places, mode="clip")


def _shape(n: int) -> tuple[int, int]:
    streams = max(1, min(STREAMS, n // SHORTEST))
    return streams, -(-n // streams)


class _Writer:
    """The coding interval of every stream, and the words that are settled but for a carry."""

    def __init__(self, streams: int, steps: int) -> None:
        self.low = np.zeros(streams, np.uint64)
        self.width = np.full(streams, np.iinfo(np.uint64).max)
        self.words = np.zeros((steps // 2 + 8, streams), np.uint64)
        self.used = np.zeros(streams, np.int64)

    def narrow(self, at: np.ndarray | slice, start: np.ndarray, size: np.ndarray, unit: np.ndarray) -> None:
        """Cut the intervals of the streams `at` to a part of them."""
        added = start * unit
        low = self.low[at] + added
        self.low[at], self.width[at] = low, size * unit
        over = np.flatnonzero(low < added)
        if len(over):
            over = over if isinstance(at, slice) else at[over]
            self.words[self.used[over] - 1, over] += np.uint64(1)
        self._put(np.flatnonzero(self.width < _LEAST))

    def _put(self, at: np.ndarray) -> None:
        used, low = self.used[at], self.low[at]
        if len(at) and used.max() == len(self.words):
            self.words = np.pad(self.words, ((0, len(self.words)), (0, 0)))
        self.words[used, at] = low >> _WORD
        self.used[at] = used + 1
        self.low[at] = low << _WORD
        self.width[at] <<= _WORD

    def finish(self) -> np.ndarray:
        """All words, stream by stream."""
        for _ in range(2):
            self._put(np.arange(len(self.low)))
        for row in range(len(self.words) - 1, 0, -1):
            self.words[row - 1] += self.words[row] >> _WORD
        return self.words.T[np.arange(len(self.words)) < self.used[:, None]].astype("<u4")


def encode_block(documents: list[np.ndarray], alphabet: int) -> bytes:
    """One block with the ids of whole documents; ids are below `alphabet`."""
    ids = np.concatenate(documents) if documents else np.zeros(0, np.int32)
    streams, steps = _shape(len(ids))
    table = np.zeros(streams * steps, np.int32)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(streams, steps).T)
    model, writer = _Model(streams, alphabet), _Writer(streams, steps)
    for now in table:
        model.predict()
        way = model.way(now)
        writer.narrow(slice(None), *model.share(way), writer.width >> _SCALE_BITS)
        rest = np.flatnonzero(way == 2)
        writer.narrow(rest, *model.frequency(now[rest]), writer.width[rest] // model.cumulated[-1])
        model.learn(now, way)
    words = writer.finish()
    counts = np.array([len(d) for d in documents], "<u4")
    body = counts.tobytes() + writer.used.astype("<u4").tobytes() + words.tobytes()
    return HEADER.pack(MAGIC, len(documents), len(ids), streams, zlib.crc32(body)) + body


def decode_block(block: bytes, alphabet: int) -> list[np.ndarray]:
    """The ids of each document of a block. Raises DamagedBlock if any byte has changed."""
    if len(block) < HEADER.size:
        raise DamagedBlock("the block is cut off")
    magic, n_documents, n, streams, checksum = HEADER.unpack_from(block)
    body = block[HEADER.size :]
    if magic != MAGIC or zlib.crc32(body) != checksum or streams != _shape(n)[0]:
        raise DamagedBlock("the block does not match its checksum")
    numbers = np.frombuffer(body, "<u4")
    counts, used, words = np.split(numbers, [n_documents, n_documents + streams])
    at = np.cumsum(used, dtype=np.int64) - used
    code = words[at].astype(np.uint64) << _WORD | words[at + 1]
    at += 2
    width = np.full(streams, np.iinfo(np.uint64).max)
    model = _Model(streams, alphabet)

    def refill() -> None:
        which = np.flatnonzero(width < _LEAST)
        places = at[which]
        code[which] = code[which] << _WORD | words[places]
        at[which] = places + 1
        width[which] <<= _WORD

    table = np.zeros((_shape(n)[1], streams), np.int32)
    for now in table:
        model.predict()
        unit = width >> _SCALE_BITS
        first = model.state + len(model.tally)
        way = (code >= _at(model.shares, first) * unit).astype(np.int64) + (code >= _at(model.shares, first + len(model.tally)) * unit)
        start, size = model.share(way)
        code -= start * unit
        width[:] = size * unit
        refill()
        now[:] = model.guesses[1] + (model.guesses[0] - model.guesses[1]) * (way == 0)
        rest = np.flatnonzero(way == 2)
        unit = width[rest] // model.cumulated[-1]
        value = np.minimum(code[rest] // unit, model.cumulated[-1] - 1).astype(np.uint32)
        ids = np.searchsorted(model.cumulated, value, "right") - 1
        start, size = model.frequency(ids)
        now[rest] = ids
        code[rest] -= start * unit
        width[rest] = size * unit
        refill()
        model.learn(now, way)
    return np.split(table.T.ravel()[:n].view(np.uint32), np.cumsum(counts, dtype=np.int64)[:-1]) if n_documents else []
