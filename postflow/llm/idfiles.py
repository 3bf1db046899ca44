"""Token ids of a corpus in compressed files, in id order, and back.

The files are Parquet tables whose rows are blocks of the format in `idcoder`: `part` and
`number` order them, `doc_ids` names their documents, `n_ids` counts their ids. So Spark
writes, splits and recovers them, and each block is decoded by itself.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.idcoder import decode_block, encode_block
from postflow.llm.small import attach, checkpointed
from postflow.llm.textbytes import Texts, slices

BLOCK_IDS = 1_000_000
PART_BYTES = 16 << 20
END = 0

# What a character is, read from its last two bytes. A character that may be white, a control
# character and the inside of a character are OTHER: no piece ends or begins there.
OTHER, WHITE, LETTER, MARK, SIGN = range(5)
CACHED_BYTES = 8_000_000
JOINED = 200  # new pieces that the library gets as one text


def _kinds() -> np.ndarray:
    """The kind of every pair of bytes' last one; MARK is for ASCII, SIGN for what else is visible."""
    kinds = np.full((256, 256), OTHER, np.uint8)
    kinds[:, 33:127] = MARK
    kinds[:, [*range(65, 91), *range(97, 123)]] = LETTER
    kinds[:, [*range(9, 14), 32]] = WHITE
    for code in range(0xA1, 0x250):
        before, last = chr(code).encode()
        kinds[before, last] = LETTER if chr(code).isalpha() else SIGN
    # Characters of three and four bytes. White ones have 0x80, 0x81 or 0x9A before the last byte.
    kinds[0x82:0xC0, 0x80:0xC0] = SIGN
    kinds[0x9A, 0x80:0xC0] = OTHER
    return kinds.ravel()


_KINDS = _kinds()
# Whether a piece may begin between two kinds: no token of a byte-level vocabulary spans a visible
# character and the space behind it, or a letter and the mark or digit behind it.
_CUTS = np.zeros((5, 5), bool)
_CUTS[[LETTER, MARK, SIGN], WHITE] = True
_CUTS[LETTER, MARK] = True


class PieceEncoder:
    """The tokenizers library, asked once for each distinct piece of text.

    A piece is a word with the white space before it, or the marks behind a word.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        vocabulary = self._library.get_vocab()
        self.alphabet = max(vocabulary.values()) + 1
        special = {i: token.content.encode() for i, token in self._library.get_added_tokens_decoder().items()}
        self._special = re.compile(b"|".join(map(re.escape, special.values()))) if special else None
        # Bytes of text in each token: vocabulary files write one character for each byte.
        self._sizes = np.zeros(self.alphabet, np.int64)
        for token, i in vocabulary.items():
            self._sizes[i] = len(special.get(i, token))
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids = pa.array([], pa.large_binary())
        self._bytes = 0

    def _pieces(self, texts: Texts) -> np.ndarray:
        """First byte of every piece."""
        data = texts.data
        pairs = data.astype(np.uint16)
        pairs[1:] |= pairs[:-1] << 8
        kinds = _KINDS.take(pairs)
        first = np.zeros(len(data) + 1, bool)
        first[1:-1] = _CUTS.ravel().take(kinds[:-1] * np.uint8(5) + kinds[1:])
        for found in self._special.finditer(data) if self._special else ():
            first[found.start() + 1 : found.end()] = False
        first[texts.offsets] = True
        return np.flatnonzero(first[:-1])

    def _ask(self, pieces: list[bytes]) -> pa.Array:
        """Token ids of each piece, little-endian."""
        # A visible end and a space part two pieces for the library too, so such pieces can share a text.
        ends = _KINDS[[int.from_bytes(p[-2:]) for p in pieces]]
        apart = [i for i, p in enumerate(pieces) if p[0] not in b" \t\n\v\f\r" or ends[i] < LETTER]
        joined = np.delete(np.arange(len(pieces)), apart).tolist()
        order = apart + joined
        texts = [pieces[i] for i in apart]
        texts += [b"".join([pieces[i] for i in joined[at : at + JOINED]]) for at in range(0, len(joined), JOINED)]
        found = self._library.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, "<u4") for f in found])
        lasts = np.cumsum(np.fromiter((len(pieces[i]) for i in order), np.int64, len(order)))
        offsets = np.append(0, np.searchsorted(np.cumsum(self._sizes[ids]), lasts) + 1) * 4
        column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(order), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        return column.take(pa.array(np.argsort(order)))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Token ids of each whole text of an Arrow column; null counts as empty."""
        texts = Texts.column(column)
        starts = self._pieces(texts)
        offsets = np.append(starts, len(texts.data))
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._bytes > CACHED_BYTES:
            self._forget()
        new = [p for p in distinct if p not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._ids), len(self._ids) + len(new))))
            self._ids = pa.concat_arrays([self._ids, self._ask(new)])
            self._bytes += sum(map(len, new))
        places = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        _, ends, ids = self._ids.take(pa.array(places[coded.indices.to_numpy()])).buffers()
        ends = np.frombuffer(ends, np.int64, len(starts) + 1) // 4
        of_text = ends[np.searchsorted(starts, texts.offsets)]
        ids = np.frombuffer(ids, "<u4", ends[-1])
        return [ids[a:b] for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist())]


@functools.lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of a vocabulary file's content, kept by a worker process with the pieces it knows."""
    return PieceEncoder(definition)


def write_ids(documents: DataFrame, definition: str, folder: str) -> None:
    """Encode every whole text with the tokenizers library and write its ids to `folder`.

    An END id follows each document. Documents are in ascending id order, those without id
    first; null texts count as empty. `definition` is the content of the vocabulary file.
    """
    rows = documents.select("doc_id", "text")
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    id_type = rows.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        alphabet = encoder.alphabet
        part, number = TaskContext.get().partitionId(), 0
        names: list = []
        ids: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "number": pa.array([number], pa.int32()),
                    "n_ids": pa.array([sum(map(len, ids))], pa.int64()),
                    "doc_ids": pa.array([names], pa.list_(kind)),
                    "block": pa.array([encode_block(ids, alphabet)], pa.binary()),
                }
            )

        kind = pa.int64()
        for batch in slices(batches):
            kind = batch.column("doc_id").type
            names += batch.column("doc_id").to_pylist()
            ids += [np.append(found, np.uint32(END)) for found in encoder.encode(batch.column("text"))]
            if sum(map(len, ids)) >= BLOCK_IDS:
                yield block()
                names, ids, number = [], [], number + 1
        if names:
            yield block()

    ordered = rows.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    schema = f"part int, number int, n_ids long, doc_ids array<{id_type.simpleString()}>, block binary"
    ordered.mapInArrow(run, schema).write.parquet(folder)


def read_ids(spark: SparkSession, folder: str, alphabet: int) -> DataFrame:
    """Return doc_id, start and ids (binary: little-endian 32-bit integers) from the files.

    `start` is the number of ids of all documents before.
    """
    files = spark.read.parquet(folder)
    blocks = files.select("part", "number", "n_ids")
    earlier = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    within = blocks.select("part", "number", earlier(Window.partitionBy("part").orderBy("number")).alias("block_start"))
    starts = within.join(parts, "part").select(
        F.col("part").alias("in_part"), F.col("number").alias("in_number"), (F.col("part_start") + F.col("block_start")).alias("block_start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = decode_block(batch.column("block")[row].as_py(), alphabet)
                lengths = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[row].values,
                        pa.array(batch.column("block_start")[row].as_py() + np.cumsum(lengths) - lengths),
                        pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    placed = attach(files, checkpointed(starts), (F.col("part") == F.col("in_part")) & (F.col("number") == F.col("in_number")))
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select("block_start", "doc_ids", "block").mapInArrow(run, f"doc_id {id_type}, start long, ids binary")
