"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A text is split into pieces by the tokenizer's pattern. The merges within a piece are found
with a segment tree over the ranks of its adjacent pairs: the root yields the leftmost pair
of lowest rank, and a merge changes three leaves and the nodes above them. Many pieces are
merged side by side, one tree per row of an array.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from postflow.llm.textbytes import SMALL_SLICE, slices

# The split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 300_000
_NONE = np.int64(1 << 62)


def _byte_symbols() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairTokenizer:
    """Encoder and decoder for one vocabulary file (byte-level BPE, JSON)."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        symbols = _byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.tokens |= {i: content.encode() for content, i in self.special.items()}
        self._single = np.zeros(256, np.int64)
        for c, b in symbols.items():
            self._single[b] = vocab[c]
        self._pieces = regex.compile(PIECES)
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.size = self._base = max(self.tokens) + 1
        keys = np.array([vocab[a] * self._base + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = np.append(keys[order], _NONE), np.append(order, 0)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, _NONE where there is no merge."""
        keys = left * self._base + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], _NONE)

    def _merge(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of `ids` (padded) to its end; returns ids and which of them remain."""
        n, columns = ids.shape
        width = 1 << (columns - 1).bit_length()
        place = np.arange(columns)
        alive = place < lengths[:, None]
        following = np.tile(place + 1, (n, 1))
        previous = np.tile(place - 1, (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        leaf = lambda rank, at: np.where(rank == _NONE, _NONE, rank * width + at)
        tree[:, width : width + columns - 1] = np.where(alive[:, 1:], leaf(rank, place[:-1]), _NONE)
        for level in range(width.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            best = tree[rows, 1]
            left = best % width
            right = following[rows, left]
            ids[rows, left] = self._merged[best // width]
            alive[rows, right] = False
            after, before = following[rows, right], previous[rows, left]
            following[rows, left] = after
            has_after, has_before = after < lengths[rows], before >= 0
            tree[rows, width + right] = _NONE
            tree[rows, width + left] = _NONE
            r, x, y = rows[has_after], left[has_after], after[has_after]
            previous[r, y] = x
            tree[r, width + x] = leaf(self._rank(ids[r, x], ids[r, y]), x)
            r, x, y = rows[has_before], before[has_before], left[has_before]
            tree[r, width + x] = leaf(self._rank(ids[r, x], ids[r, y]), x)
            changed = np.concatenate([rows, rows, r])
            node = (np.concatenate([right, left, x]) + width) >> 1
            while node[0]:
                tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
                node >>= 1
            rows = rows[tree[rows, 1] != _NONE]
        return ids, alive

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, as little-endian 32-bit integers."""
        raw = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        out: list[bytes] = [b""] * len(raw)
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            # Rows of like length together, at most 2**20 bytes and one power of two at a time.
            longest = 2 * int(lengths[order[at]])
            end = min(int(np.searchsorted(lengths[order], longest, "right")), at + max(1, (1 << 20) // max(1, longest)))
            rows, at = order[at:end], end
            width = max(2, int(lengths[rows[-1]]))
            table = np.zeros((len(rows), width), np.int64)
            inside = np.arange(width) < lengths[rows][:, None]
            table[inside] = self._single[np.frombuffer(b"".join(raw[i] for i in rows), np.uint8)]
            ids, alive = self._merge(table, lengths[rows])
            counts = np.cumsum(alive.sum(1)) * 4
            flat = ids[alive].astype("<u4").tobytes()
            start = 0
            for i, stop in zip(rows.tolist(), counts.tolist()):
                out[i] = flat[start:stop]
                start = stop
        return out

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        split = []
        for text in texts:
            parts = self._split.split(text) if self._split else [text]
            split.append([self._pieces.findall(p) if i % 2 == 0 else self.special[p] for i, p in enumerate(parts)])
        if len(self._known) > CACHED_PIECES:
            self._known.clear()
        known = self._known
        new = [p for p in {p for parts in split for ps in parts if isinstance(ps, list) for p in ps} if p not in known]
        known.update(zip(new, self.encode_pieces(new)))
        return [
            b"".join(b"".join(map(known.__getitem__, ps)) if isinstance(ps, list) else ps.to_bytes(4, "little") for ps in parts)
            for parts in split
        ]

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def tokenizer(definition: str) -> BytePairTokenizer:
    """The tokenizer of a vocabulary file's content, built once a worker process."""
    return BytePairTokenizer(definition)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Return doc_id and ids (binary: little-endian 32-bit integers) of every whole text.

    `definition` is the content of the vocabulary file. Null texts count as empty and have
    no ids. No rows are shuffled, and equal rows give equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition)
        for part in slices(batches, SMALL_SLICE):
            ids = encoder.encode(t or "" for t in part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Add `text`, decoded from `ids`, to rows of doc_id and ids. Null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = tokenizer(definition)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [None if ids is None else decoder.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
