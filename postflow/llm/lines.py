"""Keep documents by their lines: a linear-chain conditional random field marks content.

Every line of a text is labelled content or boilerplate. The labels depend on the line's own
features and on the label before it; Viterbi decoding finds the best sequence. A document is
kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.textbytes import SPACE, Texts, mixed, repeated, slices, span_hashes, totals

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
MARKS = np.isin(np.arange(256), list(b"!?"))
N_FEATURES = 8
PIECE = 64  # lines in a training sequence; longer texts give several
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Measured:
    """Counts per text and features per line of a slice of texts."""

    def __init__(self, texts: Texts) -> None:
        data, size = texts.data, len(texts)
        starts, ends, owner = texts.words()
        words = span_hashes(data, starts, ends)
        self.n_words = np.bincount(owner, minlength=size)
        inside = ~SPACE[data] & ((data & 0xC0) != 0x80)
        self.word_chars = totals(inside, texts.offsets[:-1], texts.offsets[1:])
        self.n_symbols = totals(SYMBOLS[data], texts.offsets[:-1], texts.offsets[1:])

        in_repeat = np.zeros(len(words), bool)
        if len(words) > 2:
            text_key = mixed(owner.astype(np.uint64) + np.uint64(1))
            windows = mixed(mixed(words[:-2] + text_key[:-2]) + words[1:-1]) * np.uint64(3) + words[2:]
            whole = owner[:-2] == owner[2:]
            at = np.flatnonzero(whole)[repeated(windows[whole])]
            for step in range(3):
                in_repeat[at + step] = True
        self.n_repeat_words = np.bincount(owner, in_repeat, size).astype(np.int64)

        begin, stop, self.owner = texts.lines()
        first = np.searchsorted(starts, begin)
        self.line_words = np.searchsorted(starts, stop) - first
        keys = mixed(span_hashes(data, begin, stop) + self.owner.astype(np.uint64))
        seen = np.ones(len(keys), bool)
        seen[np.unique(keys, return_index=True)[1]] = False
        copies = seen & (self.line_words > 0)
        self.n_dup_lines = np.bincount(self.owner, copies, size).astype(np.int64)
        share = lambda flags, of: totals(flags, begin, stop) / np.maximum(of, 1)
        same = np.zeros(len(words), bool)
        same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        chars = totals(inside, begin, stop)
        self.features = np.column_stack(
            [
                np.ones(len(begin)),
                np.minimum(1, 4 * share(SYMBOLS[data], chars)),
                share(UPPER[data], chars),
                np.minimum(1, share(MARKS[data], self.line_words)),
                totals(same, first, first + self.line_words) / np.maximum(self.line_words, 1),
                totals(in_repeat, first, first + self.line_words) / np.maximum(self.line_words, 1),
                copies,
                self.line_words < 4,
            ]
        ).astype(np.float64)


class LineField:
    """Weights of the field: label 1 is content, label 0 boilerplate."""

    def __init__(self, weights: np.ndarray | None = None, moves: np.ndarray | None = None) -> None:
        self.weights = np.zeros(N_FEATURES) if weights is None else weights
        self.moves = np.zeros((2, 2)) if moves is None else moves

    def decode(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Best labels of all lines; texts without evidence either way count as content.

        Lines of one text follow each other. All texts advance together, line by line.
        """
        gain = features @ self.weights
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
        lengths = np.diff(np.append(starts, len(owner)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        came = np.zeros((len(owner), 2), np.int8)
        best = np.column_stack([np.zeros(len(starts)), gain[starts]])
        for t in range(1, int(lengths.max(initial=0))):
            on = int(np.searchsorted(-lengths, -t, "left"))
            options = best[:on, :, None] + self.moves
            at = starts[:on] + t
            came[at] = options[:, 1] >= options[:, 0]
            best[:on] = options.max(1)
            best[:on, 1] += gain[at]
        label = np.zeros(len(owner), np.int8)
        label[starts + lengths - 1] = best[:, 1] >= best[:, 0]
        for t in range(int(lengths.max(initial=0)) - 1, 0, -1):
            at = starts[: int(np.searchsorted(-lengths, -t, "left"))] + t
            label[at - 1] = came[at, label[at]]
        return label

    @classmethod
    def fit(cls, sequences: list[tuple[np.ndarray, int]], steps: int = 200, rate: float = 0.3, decay: float = 0.01) -> LineField:
        """Maximise the likelihood of sequences whose lines all carry one label.

        `decay` keeps the weights small, and with them the pull between neighbouring lines.
        """
        field = cls()
        if len({label for _, label in sequences}) < 2:
            return field
        pieces = [(f[i : i + PIECE], y) for f, y in sequences for i in range(0, len(f), PIECE)]
        longest = max(len(f) for f, _ in pieces)
        x, on = np.zeros((longest, len(pieces), N_FEATURES)), np.zeros((longest, len(pieces)), bool)
        for i, (f, _) in enumerate(pieces):
            x[: len(f), i], on[: len(f), i] = f, True
        y = np.array([label for _, label in pieces])
        # Both labels weigh the same, however many sequences have them.
        weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) / np.maximum(on.sum(0), 1)
        slope = [np.zeros(N_FEATURES), np.zeros((2, 2))]
        for _ in range(steps):
            chance, pairs = field._marginals(x, on)
            truth = np.zeros((len(y), 2, 2))
            truth[np.arange(len(y)), y, y] = 1
            ahead = np.einsum("tb,tbf->f", on * weight * (y - chance), x) - decay * field.weights
            jumps = np.einsum("b,tbij->ij", weight, on[1:, :, None, None] * (truth - pairs)) - decay * field.moves
            for i, (value, g) in enumerate(((field.weights, ahead), (field.moves, jumps))):
                slope[i] = 0.9 * slope[i] + g
                value += rate * slope[i]
        return field

    def _marginals(self, x: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of content per line, and of each pair of neighbouring labels."""
        gain = x @ self.weights
        own = np.exp(np.stack([np.zeros_like(gain), gain], -1) - np.maximum(gain, 0)[..., None])
        step = np.exp(self.moves - self.moves.max())
        ahead, behind = np.empty_like(own), np.ones_like(own)
        ahead[0] = own[0] / own[0].sum(-1, keepdims=True)
        for t in range(1, len(x)):
            new = (ahead[t - 1] @ step) * own[t]
            ahead[t] = np.where(on[t, :, None], new / new.sum(-1, keepdims=True), ahead[t - 1])
        for t in range(len(x) - 2, -1, -1):
            new = (own[t + 1] * behind[t + 1]) @ step.T
            behind[t] = np.where(on[t + 1, :, None], new / new.sum(-1, keepdims=True), 1)
        both = ahead * behind
        pairs = ahead[:-1, :, :, None] * step * (own[1:] * behind[1:])[:, :, None, :]
        return both[..., 1] / both.sum(-1), pairs / pairs.sum((2, 3), keepdims=True)


def train(documents: DataFrame, labels: DataFrame, rows: int = 3000) -> LineField:
    """Fit the field on about `rows` documents with a quality label, chosen by id hash.

    The lines of a good document (quality 1) count as content, those of a bad one as
    boilerplate. Without labels of both kinds every line counts as content.
    """
    rated = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
    share = rows / max(1, rated.count())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1e6 * share))
    sample = documents.select("doc_id", "text").filter(chosen).join(rated.filter(chosen), "doc_id").select("text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Measured(Texts.column(part.column("text")))
            cuts = np.flatnonzero(np.diff(found.owner)) + 1
            features = [f.astype("<f4").tobytes() for f in np.split(found.features, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), part.column("quality").cast(pa.int32())], ["features", "quality"])

    rows = sample.mapInArrow(run, "features binary, quality int").collect()
    return LineField.fit([(np.frombuffer(r["features"], "<f4").reshape(-1, N_FEATURES).astype(float), int(r["quality"] == 1)) for r in sorted(rows)])


def judge_documents(documents: DataFrame, field: LineField, least_content: float = 0.5) -> DataFrame:
    """Return doc_id, the counts of _MEASURES and content_share for every whole text.

    `content_share` is the part of a text's words in content lines; a text without words has
    1. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Measured(Texts.column(part.column("text")))
            label = field.decode(found.features, found.owner)
            content = np.bincount(found.owner, found.line_words * label, len(part))
            share = np.where(found.n_words > 0, content / np.maximum(found.n_words, 1), 1.0)
            columns = [pa.array(getattr(found, m).astype(np.int64)) for m in _MEASURES]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, pa.array(share)], ["doc_id", *_MEASURES, "content_share"])

    rows = documents.select("doc_id", "text")
    counts = ", ".join(f"{m} long" for m in _MEASURES)
    judged = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, content_share double")
    return judged.withColumn("mostly_content", F.col("content_share") >= least_content)
