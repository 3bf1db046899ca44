"""Score texts for toxicity with a bidirectional gated recurrent network.

The network reads windows of WINDOW words, each starting STRIDE words after the last, so that
every passage lies within a window. Each word enters by what the labelled texts say about the
word itself and about the character triples in it. Attention pools a window's states into one
score, and the highest score of its windows is the document's. Training and scoring are plain
numpy; a window's arithmetic runs side by side with that of thousands of others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.neardup import shingles
from postflow.llm.small import attach, checkpointed
from postflow.llm.textbytes import LOWER, SMALL_SLICE, Texts, slices, span_hashes

WINDOW, STRIDE = 32, 16
STATES = 8
TRIPLES = 1 << 16  # buckets of character triples, a 16-bit number
TOGETHER = 4096  # windows scored at once
TRAINING_SLICE = 1 << 19
_INPUTS = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _codes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their text numbers and spans, and the bucket of each byte's triple."""
    data = np.where(LOWER[texts.data] >= 128, texts.data, LOWER[texts.data])
    starts, ends, owner = texts.words()
    letters = ((data >= 97) & (data <= 122)) | (data >= 128)
    # Punctuation around a word does not make another word.
    first, last = starts.copy(), ends.copy()
    for _ in range(3):
        first += (first < last) & ~letters[np.minimum(first, len(data) - 1)]
        last -= (first < last) & ~letters[last - 1]
    words = span_hashes(data, first, last)
    triple = data.astype(np.uint32)
    triple[1:] += data[:-1].astype(np.uint32) << 8
    triple[2:] += data[:-2].astype(np.uint32) << 16
    return words, owner, starts, ends, (triple * np.uint32(0x9E3779B1) >> 16).astype(np.uint16)


def _windows(owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of every window, which of them exist, and the windows' text numbers."""
    # 32 bits suffice for the words at hand and halve the largest array.
    counts = np.bincount(owner, minlength=size).astype(np.int32)
    n = 1 + np.maximum(0, -((WINDOW - counts) // STRIDE))
    of = np.repeat(np.arange(size, dtype=np.int32), n)
    turn = np.arange(len(of), dtype=np.int32) - np.repeat(np.cumsum(n, dtype=np.int32) - n, n)
    place = turn[:, None] * STRIDE + np.arange(WINDOW, dtype=np.int32)
    exists = place < counts[of][:, None]
    place += (np.cumsum(counts, dtype=np.int32) - counts)[of][:, None]
    place *= exists
    return place, exists, of


class ToxicityNetwork:
    """Input tables and weights. Untrained, it gives every text the score 0."""

    def __init__(self) -> None:
        self.words = np.zeros(1, np.uint64)
        self.word_odds = np.zeros(1, np.float32)
        self.character_odds = np.zeros(TRIPLES, np.float32)
        self.weights: dict[str, np.ndarray] | None = None

    def inputs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """What each word brings along, and its text number."""
        words, owner, starts, ends, triples = _codes(texts)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        of_words = np.where(self.words[at] == words, self.word_odds[at], 0)
        return _inputs(of_words, self.character_odds[triples], starts, ends), owner

    def score(self, texts: Texts) -> np.ndarray:
        """Score of each whole text, from 0 to 1."""
        best = np.zeros(len(texts))
        if self.weights is None:
            return best
        inputs, owner = self.inputs(texts)
        if not len(inputs):
            inputs = np.zeros((1, _INPUTS), np.float32)
        place, exists, of = _windows(owner, len(texts))
        for at in range(0, len(of), TOGETHER):
            part = slice(at, at + TOGETHER)
            x = inputs[place[part].T] * exists[part].T[..., None]
            np.maximum.at(best, of[part], _sigmoid(_forward(self.weights, x, exists[part].T)[0]))
        return best


def _inputs(of_words: np.ndarray, of_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per word its own value, the mean over its bytes, and 1."""
    running = np.concatenate([[0.0], np.cumsum(of_bytes, dtype=np.float64)])
    spelled = (running[ends] - running[starts]) / np.maximum(ends - starts, 1)
    return np.column_stack([of_words, spelled, np.ones(len(of_words))]).astype(np.float32)


def _run(w: dict, side: str, x: np.ndarray, on: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction for time-major inputs; padding carries the state along."""
    wx, wh = w["x" + side], w["h" + side]
    h = np.zeros((x.shape[1], STATES), x.dtype)
    states, trace = np.empty((*x.shape[:2], STATES), x.dtype), []
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        from_x, from_h = x[t] @ wx, h @ wh
        gates = _sigmoid(from_x[:, : 2 * STATES] + from_h[:, : 2 * STATES])
        z, r = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(from_x[:, 2 * STATES :] + r * from_h[:, 2 * STATES :])
        if keep:
            trace.append((t, h, z, r, new, from_h[:, 2 * STATES :]))
        h = np.where(on[t][:, None], new + z * (h - new), h)
        states[t] = h
    return states, trace


def _forward(w: dict, x: np.ndarray, on: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Logit of each window, and what the backward pass needs."""
    runs = [_run(w, side, x, on, keep) for side in "fb"]
    states = np.concatenate([runs[0][0], runs[1][0]], -1)
    care = np.exp(np.minimum(states @ w["look"], 30)) * on
    care = care / np.maximum(care.sum(0), 1e-9)
    pooled = np.einsum("tb,tbs->bs", care, states)
    return pooled @ w["out"][:-1] + w["out"][-1], (runs, states, care, pooled)


def _gradients(w: dict, x: np.ndarray, on: np.ndarray, truth: np.ndarray) -> dict:
    """Gradient of the mean logistic loss by back-propagation through time."""
    logit, (runs, states, care, pooled) = _forward(w, x, on, keep=True)
    error = (_sigmoid(logit) - truth) / len(truth)
    g = {"out": np.append(pooled.T @ error, error.sum()).astype(x.dtype)}
    to_pooled = error[:, None] * w["out"][:-1]
    by_care = np.einsum("bs,tbs->tb", to_pooled, states)
    to_look = care * (by_care - (care * by_care).sum(0))
    g["look"] = np.einsum("tb,tbs->s", to_look, states)
    to_states = care[..., None] * to_pooled + to_look[..., None] * w["look"]
    for i, side in enumerate("fb"):
        wh, own = w["h" + side], to_states[..., i * STATES : (i + 1) * STATES]
        gx, gh = np.zeros_like(w["x" + side]), np.zeros_like(wh)
        back = np.zeros((x.shape[1], STATES), x.dtype)
        for t, h, z, r, new, recalled in reversed(runs[i][1]):
            back = back + own[t]
            live = np.where(on[t][:, None], back, 0)
            to_new = live * (1 - z) * (1 - new**2)
            to_gates = np.concatenate([live * (h - new) * z * (1 - z), to_new * recalled * r * (1 - r)], 1)
            gx += x[t].T @ np.concatenate([to_gates, to_new], 1)
            from_h = np.concatenate([to_gates, to_new * r], 1)
            gh += h.T @ from_h
            back = np.where(on[t][:, None], live * z + from_h @ wh.T, back)
        g["x" + side], g["h" + side] = gx, gh
    return g


def _fresh(texts: Texts) -> np.ndarray:
    """Texts that are no copies of earlier ones; copies would make their words look telling."""
    parts = [(found, (of + at).astype(np.int32)) for at, part in texts.cut(TRAINING_SLICE) for found, of in [shingles(part)]]
    found, of = (np.concatenate(x) for x in zip(*parts))
    del parts
    seen = np.ones(len(found), bool)
    seen[np.unique(found, return_index=True)[1]] = False
    return 2 * np.bincount(of, seen, len(texts)) <= np.bincount(of, minlength=len(texts))


class _Odds:
    """Log ratio of how many toxic and how many other texts have a bucket.

    Buckets that few texts have stay close to 0.
    """

    def __init__(self, size: int, toxic: np.ndarray) -> None:
        self.size, self.is_toxic = size, toxic
        self.ratio = (~toxic).sum() / toxic.sum()
        self.toxic, self.other = np.zeros(size, np.int64), np.zeros(size, np.int64)

    def add(self, buckets: np.ndarray, owner: np.ndarray) -> None:
        """Count the buckets of whole texts, which come in ascending order."""
        pairs = np.unique(owner.astype(np.int64) * self.size + buckets)
        bad, held = self.is_toxic[pairs // self.size], pairs % self.size
        self.toxic += np.bincount(held[bad], minlength=self.size)
        self.other += np.bincount(held[~bad], minlength=self.size)

    def _of(self, toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.log((toxic + 1) * self.ratio / (other + self.ratio)).astype(np.float32)

    def table(self) -> np.ndarray:
        return self._of(self.toxic, self.other)

    def without_own(self, buckets: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The ratio that each bucket would have if its own text had not been counted.

        So training texts look to the network as new texts will.
        """
        toxic = self.is_toxic[owner]
        return self._of(self.toxic[buckets] - toxic, self.other[buckets] - ~toxic)


def _spelled(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, then the place, triple and text number of each byte in them."""
    _, owner, starts, ends, triples = _codes(part)
    inside = np.zeros(len(triples) + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    return starts, ends, at, triples[at], np.repeat(owner, ends - starts)


def fit(texts: Texts, toxic: np.ndarray, toxic_share: float, steps: int = 250, batch: int = 256, rate: float = 0.02) -> ToxicityNetwork:
    """Train on whole texts; `toxic_share` is that of the texts to be scored. Of each text, the window with the most suspicious word stands for it."""
    network = ToxicityNetwork()
    if not toxic.any() or toxic.all():
        return network
    # The bytes' own arrays are many times the text, so they exist for a slice at a time.
    parts = [(codes[0], (codes[1] + at).astype(np.int32)) for at, part in texts.cut(TRAINING_SLICE) for codes in [_codes(part)]]
    words, owner = (np.concatenate(x) for x in zip(*parts))
    del parts
    network.words, words = np.unique(words, return_inverse=True)
    words = words.astype(np.int32)
    word_odds, character_odds = _Odds(len(network.words), toxic), _Odds(TRIPLES, toxic)
    cuts = np.searchsorted(owner, np.arange(0, len(toxic) + 100, 100))
    for start, end in zip(cuts, cuts[1:]):
        word_odds.add(words[start:end], owner[start:end])
    for at, part in texts.cut(TRAINING_SLICE):
        _, _, _, triples, of = _spelled(part)
        character_odds.add(triples, of + at)
    network.word_odds, network.character_odds = word_odds.table(), character_odds.table()
    own_words, inputs, done = word_odds.without_own(words, owner), np.empty((len(words), _INPUTS), np.float32), 0
    for at, part in texts.cut(TRAINING_SLICE):
        starts, ends, bytes_of, triples, of = _spelled(part)
        spelled = np.zeros(len(part.data), np.float32)
        spelled[bytes_of] = character_odds.without_own(triples, of + at)
        own = slice(done, done + len(starts))
        inputs[own] = _inputs(own_words[own], spelled, starts, ends)
        done += len(starts)
    place, exists, of = _windows(owner, len(texts))
    suspicion = np.where(exists, inputs[:, 0][place], np.float32(-9)).max(1)
    order = np.lexsort((-suspicion, of))
    chosen = order[np.unique(of[order], return_index=True)[1]]
    chance = np.random.default_rng(3)
    draw = lambda *shape: (chance.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {"look": draw(2 * STATES), "out": np.append(draw(2 * STATES), 0).astype(np.float32)}
    for side in "fb":
        w["x" + side], w["h" + side] = draw(_INPUTS, 3 * STATES), draw(STATES, 3 * STATES)
    pace = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    kinds = [chosen[toxic[of[chosen]]], chosen[~toxic[of[chosen]]]]
    for step in range(1, steps + 1):
        pick = np.concatenate([chance.choice(kind, batch // 2) for kind in kinds])
        x = inputs[place[pick].T] * exists[pick].T[..., None]
        for k, g in _gradients(w, x, exists[pick].T, toxic[of[pick]]).items():
            mean, square = (0.9 * pace[k][0] + 0.1 * g, 0.99 * pace[k][1] + 0.01 * g * g)
            pace[k] = mean, square
            w[k] = (w[k] - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    # The batches held as many toxic texts as others; new texts do not.
    w["out"][-1] += np.log(toxic_share / (1 - toxic_share))
    network.weights = w
    return network


def train(documents: DataFrame, labels: DataFrame, learn: Column, rows: int = 4000, size: int = 16 << 20) -> ToxicityNetwork:
    """Fit the network on about `rows` labelled documents for which `learn` holds.

    Half of them are toxic, if there are enough; they are chosen by the hash of their id and
    read by the driver. They have about `size` bytes together at most, and texts of more than
    a sixteenth of that are left out. Without labels of both kinds the network stays untrained.
    """
    rated = labels.filter(F.col("toxic").isNotNull() & learn).select(F.col("doc_id").alias("rated"), (F.col("toxic") == 1).alias("bad"))
    counts = {r["bad"]: r["count"] for r in rated.groupBy("bad").count().collect()}
    share = F.when(F.col("bad"), rows / 2 / counts.get(True, 1)).otherwise(rows / 2 / counts.get(False, 1))
    chosen = checkpointed(rated.filter(F.pmod(F.xxhash64("rated"), F.lit(1_000_000)) < share * 1_000_000))
    texts = documents.select("doc_id", "text").filter(16 * F.coalesce(F.octet_length("text"), F.lit(0)) <= size)
    found = attach(texts, chosen, F.col("doc_id") == F.col("rated")).select("doc_id", "text", "bad")
    total = found.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if total > size:
        found = found.filter(F.pmod(F.xxhash64(F.lit("size"), "doc_id"), F.lit(1_000_000)) < size / total * 1_000_000)
    found = found.toArrow()
    found = found.sort_by("doc_id")
    if not len(found):
        return ToxicityNetwork()
    found = found.filter(pa.array(_fresh(Texts.column(found.column("text").combine_chunks()))))
    return fit(Texts.column(found.column("text").combine_chunks()), found.column("bad").to_numpy().astype(bool), counts.get(True, 0) / sum(counts.values()))


def score_documents(documents: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """Return doc_id and score for every whole text. Null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SMALL_SLICE):
            score = shared.value.score(Texts.column(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(documents: DataFrame, network: ToxicityNetwork, bound: float = 0.5) -> DataFrame:
    """The documents that score below `bound`, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SMALL_SLICE):
            yield part.filter(pa.array(shared.value.score(Texts.column(part.column("text"))) < bound))

    return documents.mapInArrow(run, documents.schema)
