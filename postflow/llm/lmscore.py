"""Score texts by prediction by partial matching (PPM), next to a word-frequency baseline.

A trie of byte contexts up to five bytes long is counted over the training documents. A byte
is predicted from the longest context seen. Bytes not seen there are reached by an escape,
whose probability follows from how many different bytes the context had (method C), and the
shorter context then leaves out the bytes that the longer one has already refused (symbol
exclusion).

Contexts of up to two bytes have at most 2**24 leaves, whatever the corpus, and are broadcast.
The longer ones and the word counts have no such bound, so they stay distributed: documents are
dealt into blocks of a few megabytes, and every block receives the corpus counts of its own
words and the predictions for its own strings of six bytes. Those are made in branches of the
trie, each with all the strings whose contexts end in the same three bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.small import checkpointed
from postflow.llm.textbytes import LOWER, Texts, mixed, slices, span_hashes

BLOCK_BYTES = 8 << 20
LONGEST, SHORT = 5, 2  # bytes of the longest contexts, and of the longest that are broadcast
END = -1  # stands for the end of a text among word hashes
_COUNTS = "context long, n long"
_SCORED = "learn boolean, n_tokens long, n_known long, known_log double, score double, block_tokens long, block_words long"


def _last(strings: np.ndarray, size: int) -> np.ndarray:
    return strings & ((1 << 8 * size) - 1)


def _strings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end (0) of each text, it and the LONGEST bytes before as a number; text starts."""
    lengths = np.diff(texts.offsets)
    begins = texts.offsets[:-1] + LONGEST * np.arange(1, len(texts) + 1)
    data = np.zeros(len(texts.data) + LONGEST * (len(texts) + 1), np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(begins - texts.offsets[:-1], lengths)] = LOWER[texts.data]
    strings = np.zeros(len(data) - LONGEST, np.int64)
    for i in range(LONGEST + 1):
        strings = strings << 8 | data[i : i + len(strings)]
    # Behind each end lie zero bytes that only keep the texts apart.
    starts = texts.offsets[:-1] + np.arange(len(texts))
    kept = np.arange(len(texts.data) + len(texts)) + np.repeat((LONGEST - 1) * np.arange(len(texts)), lengths + 1)
    return strings[kept], starts


def context_counts(documents: DataFrame) -> DataFrame:
    """(context, n): how often each string of three bytes occurs, lower-cased.

    A text counts with two zero bytes before it and one behind. Null counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in slices(batches):
            strings, _ = _strings(Texts.column(part.column("text")))
            found, n = np.unique(_last(strings, SHORT + 1).astype(np.int32), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["context", "n"])

    return documents.select("text").mapInArrow(run, _COUNTS).groupBy("context").agg(F.sum("n").alias("n"))


class PartialMatching:
    """log10 probabilities of a byte after each pair of bytes."""

    def __init__(self, contexts: np.ndarray, counts: np.ndarray) -> None:
        pairs, place = np.unique(contexts >> 8, return_inverse=True)
        second = np.zeros((len(pairs), 256))
        second[place, contexts & 255] = counts
        first = np.zeros((256, 256))
        np.add.at(first, (pairs & 255), second)
        # Behind the pairs seen, one row for each last byte of a pair never seen.
        rows = np.vstack([second, np.zeros((256, 256))])
        last = np.concatenate([pairs & 255, np.arange(256)])
        self.row = len(pairs) + (np.arange(1 << 16) & 255)
        self.row[pairs] = np.arange(len(pairs))
        self.counts, self.total, self.kinds = rows, rows.sum(1), (rows > 0).sum(1)
        self.table = np.vstack(
            [self._predict(rows[i : i + 4096], first[last[i : i + 4096]], first.sum(0)) for i in range(0, len(rows), 4096)]
        )

    @staticmethod
    def _predict(*orders: np.ndarray) -> np.ndarray:
        shape = orders[0].shape
        chance, escape, left = np.zeros(shape), np.ones((shape[0], 1)), np.ones(shape, bool)
        for counts in orders:
            counts = np.where(left, counts, 0)
            n, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            total = np.maximum(n + kinds, 1)
            chance += escape * counts / total
            left &= counts == 0
            escape = np.where(n > 0, escape * kinds / total, escape)
        chance += np.where(left, escape / np.maximum(left.sum(1, keepdims=True), 1), 0)
        return np.log10(chance).astype(np.float32)

    def score(self, texts: Texts) -> np.ndarray:
        """log10 probability of each whole text and its end."""
        strings, starts = _strings(texts)
        values = self.table[self.row[_last(strings >> 8, SHORT)], strings & 255]
        return np.add.reduceat(values.astype(np.float64), starts) if len(texts) else np.zeros(0)

    def predict(self, strings: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after the LONGEST bytes before it.

        `counts` says how often each string was seen. All strings seen whose contexts end in
        the same SHORT + 1 bytes must be given together.
        """
        chance, escape, left = np.zeros(len(strings)), np.ones(len(strings)), np.ones(len(strings), bool)
        refused = None
        for size in range(LONGEST, SHORT - 1, -1):
            keys, place = np.unique(_last(strings, size + 1), return_inverse=True)
            if size > SHORT:
                n = np.bincount(place, counts, len(keys))
                context = np.unique(keys >> 8, return_inverse=True)[1]
                total, kinds = np.bincount(context, n)[context], np.bincount(context, n > 0)[context]
            else:
                row = self.row[keys >> 8]
                n, total, kinds = self.counts[row, keys & 255], self.total[row], self.kinds[row]
            own, total, open_kinds = n[place], total[place], kinds[place]
            if refused:
                longer, seen, of, longer_place, longer_kinds = refused
                again = n[np.searchsorted(keys, _last(longer, size + 1))]
                total = total - np.bincount(of, again * seen)[of][longer_place]
                open_kinds = open_kinds - longer_kinds
            both = np.maximum(total + open_kinds, 1)
            chance = np.where(left & (own > 0), escape * own / both, chance)
            left &= own == 0
            escape = np.where(total > 0, escape * open_kinds / both, escape)
            if size > SHORT:
                refused = keys, n > 0, context, place, kinds[place]
        # The table has the rest after the escape from a whole context of SHORT bytes.
        whole = np.where(self.total > 0, self.kinds / np.maximum(self.total + self.kinds, 1), 1)
        row = row[place]
        rest = escape * 10.0 ** self.table[row, strings & 255] / np.where(left, whole[row], 1)
        return np.log10(np.where(left, rest, chance)).astype(np.float32)


def train(documents: DataFrame) -> PartialMatching:
    """Count the context trie over all the given documents."""
    rows = context_counts(documents).toPandas()
    return PartialMatching(rows["context"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every lower-cased word."""
    data = LOWER[texts.data]
    starts, ends, owner = texts.words()
    return span_hashes(data, starts, ends).view(np.int64), owner


def _block_words(block: pa.Table) -> pa.Table:
    """The distinct words of a block with their number in its training documents."""
    texts = Texts.column(block.column("text").combine_chunks())
    learn = block.column("learn").to_numpy()
    words, owner = _tokens(texts)
    found, place = np.unique(np.append(words, END), return_inverse=True)
    n = np.bincount(place, np.append(learn[owner], learn.sum()), len(found)).astype(np.int64)
    return pa.table({"block": np.full(len(found), block.column("block")[0].as_py(), np.int64), "word": found, "n": n})


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on, as that compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(planes: list[bytes], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(width, -1).T.copy().view(kind)[:, 0] for p in planes])


def _distinct(texts: Texts, branches: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct strings by branch, their branches, the number of each byte's string, text starts."""
    strings, starts = _strings(texts)
    coded = pc.dictionary_encode(pa.array(strings))
    found = coded.dictionary.to_numpy()
    branch = (mixed(_last(found >> 8, SHORT + 1).astype(np.uint64)) % np.uint64(branches)).astype(np.int64)
    order = np.lexsort((found, branch))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return found[order], branch[order], rank[coded.indices.to_numpy()], starts


def _block_strings(block: pa.Table, branches: int) -> pa.Table:
    """The distinct strings of a block with their number in its training documents, a row for each branch."""
    texts = Texts.column(block.column("text").combine_chunks())
    strings, branch, place, _ = _distinct(texts, branches)
    learn = np.repeat(block.column("learn").to_numpy(), np.diff(texts.offsets) + 1)
    n = np.bincount(place, learn, len(strings)).astype(np.int32)
    found, first = np.unique(branch, return_index=True)
    cut = lambda values: pa.array([_planes(part) for part in np.split(values, first[1:])], pa.binary())
    number = np.full(len(found), block.column("block")[0].as_py(), np.int64)
    return pa.table({"block": number, "branch": found, "strings": cut(strings), "n": cut(n)})


def _branch_predictions(branch: pa.Table, model: PartialMatching) -> pa.Table:
    """For each block its strings' predictions in a branch of the trie, in the order given."""
    parts = branch.column("strings").to_pylist()
    strings, place = np.unique(_from_planes(parts, np.int64), return_inverse=True)
    counts = np.bincount(place, _from_planes(branch.column("n").to_pylist(), np.int32), len(strings))
    values = model.predict(strings, counts)[place]
    ends = np.cumsum([len(p) // 8 for p in parts])
    logs = pa.array([_planes(part) for part in np.split(values, ends[:-1])], pa.binary())
    return pa.table({"block": branch.column("block"), "branch": branch.column("branch"), "logs": logs})


def score_documents(documents: DataFrame, learn: Column) -> DataFrame:
    """Score every document by models of those for which `learn` holds.

    Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score and score. Tokens are
    the lower-cased words and one end for each text. `base_score` is the log10 probability
    under add-one smoothed word frequencies, `score` that under partial matching. Null texts
    count as empty. Without training documents, all bytes are equally likely.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    contexts = context_counts(rows.filter("learn")).toPandas()
    model = documents.sparkSession.sparkContext.broadcast(
        PartialMatching(contexts["context"].to_numpy(np.int64), contexts["n"].to_numpy(np.int64))
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    strings = rows.groupBy("block").applyInArrow(lambda block: _block_strings(block, blocks), "block long, branch long, strings binary, n binary")
    predicted = strings.groupBy("branch").applyInArrow(
        lambda branch: _branch_predictions(branch, model.value), "block long, branch long, logs binary"
    )
    words = rows.groupBy("block").applyInArrow(_block_words, "block long, word long, n long")
    same = Window.partitionBy("word")
    counted = words.select(
        "block", "word", F.sum("n").over(same).alias("n"), (F.row_number().over(same.orderBy("block")) == 1).alias("first")
    )

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        texts = Texts.column(block.column("text").combine_chunks())
        logs = known.filter(pc.is_valid(known.column("logs"))).sort_by("branch").column("logs").to_pylist()
        _, _, place, starts = _distinct(texts, blocks)
        words = known.filter(pc.is_valid(known.column("word")))
        found, owner = _tokens(texts)
        order = np.argsort(words.column("word").to_numpy())
        keys, n = words.column("word").to_numpy()[order], words.column("n").to_numpy()[order]
        first = words.column("first").to_numpy()[order]
        end = n[np.searchsorted(keys, END)]
        own = n[np.searchsorted(keys, found)]
        size = len(texts)
        once = np.arange(size) == 0
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "learn": block.column("learn"),
                "n_tokens": np.bincount(owner, minlength=size) + 1,
                "n_known": np.bincount(owner, own > 0, size).astype(np.int64) + int(end > 0),
                "known_log": np.bincount(owner, np.log10(own + 1), size) + np.log10(end + 1),
                "score": np.add.reduceat(_from_planes(logs, np.float32)[place].astype(np.float64), starts),
                "block_tokens": np.where(once, int(n[first].sum()), 0),
                "block_words": np.where(once, int((n[first] > 0).sum()), 0),
            }
        )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    known = counted.unionByName(predicted, allowMissingColumns=True)
    scored = checkpointed(rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, f"doc_id {id_type}, {_SCORED}"))
    tokens, distinct = scored.agg(F.sum("block_tokens"), F.sum("block_words")).first()
    return scored.select(
        "doc_id",
        "learn",
        "n_tokens",
        "n_known",
        F.lit(tokens or 0).cast("bigint").alias("train_tokens"),
        (F.col("known_log") - F.col("n_tokens") * F.log10(F.lit((tokens or 0) + (distinct or 0) + 1.0))).alias("base_score"),
        "score",
    )
