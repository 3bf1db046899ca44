"""Group spelling variants: words that one inserted, deleted or replaced letter turns into others.

One edit changes how often at most two letters occur, each by one. So a word's neighbours lie
close to it in the space of letter counts, which k-d trees cut into boxes, one tree for each
word length. A word looks into those boxes of its own and the two adjacent lengths that lie
within an edit's reach, and the order of the letters decides.

The upper part of the trees deals the words to tasks. It is laid out by a sample, which only
affects how even the boxes are: every word searches every box within its reach. Each task
grows the lower part for the words of its box.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.small import checkpointed
from postflow.llm.textbytes import slices
from postflow.session import written

# Words consist of these letters. Each is one byte in Latin-1.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
_WORD = re.compile(rb"[a-z\xc0-\xff]+")
_PLACE = np.zeros(256, np.int64)
_PLACE[list(LETTERS)] = np.arange(len(LETTERS))
BOX_WORDS, SAMPLED = 20_000, 32  # words in a task's box, and those of them that lay out the boxes
LEAF_WORDS = 32
_AT_ONCE = 1 << 24


def count_words(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): how often each word occurs in all texts, with A to Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts: Counter[bytes] = Counter()
            for text in part.column("text").to_pylist():
                # Other characters become question marks, which end a word as they do.
                counts.update(_WORD.findall((text or "").encode("latin-1", "replace").lower()))
            kept = {w: n for w, n in counts.items() if len(w) >= min_length}
            yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in kept], pa.string()), "n": pa.array(kept.values(), pa.int64())})

    found = documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.filter(F.col("n") >= min_count)


def letter_matrix(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    cells = _PLACE[letters] + np.arange(len(letters))[:, None] * len(LETTERS)
    return np.bincount(cells.ravel(), minlength=len(letters) * len(LETTERS)).reshape(-1, len(LETTERS)).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts, with numbered leaves of at most `most` different points."""

    def __init__(self, counts: np.ndarray, most: int) -> None:
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), most)

    def _grow(self, counts: np.ndarray, points: np.ndarray, most: int) -> int | tuple:
        if len(points) > most:
            own = counts[points]
            middle = np.partition(own, len(own) // 2, 0)[len(own) // 2]
            bounds = np.stack([middle, middle + 1])
            shares = np.stack([(own >= b).mean(0) for b in bounds])
            side, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if 0 < shares[side, letter] < 1:
                bound = int(bounds[side, letter])
                above = own[:, letter] >= bound
                return int(letter), bound, self._grow(counts, points[~above], most), self._grow(counts, points[above], most)
        self.leaves.append(points)
        return len(self.leaves) - 1

    def reach(self, counts: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the numbers of the queries that may have a partner in it.

        A partner has at most `more` letters that the query lacks, and lacks at most `fewer`
        of the query's. With 0 for both, a query reaches only the leaf in which it lies.
        """
        # `low` and `high` bound the counts of the letters by which a box was cut so far.
        todo = [(self.root, np.arange(len(counts)), more, fewer, {}, {})]
        while todo:
            node, at, more, fewer, low, high = todo.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at
                continue
            letter, bound, below, above = node
            own = counts[at, letter]
            lacks = np.maximum(bound - own, 0) - np.maximum(low.get(letter, 0) - own, 0)
            left = more - lacks
            go = left >= 0
            todo.append((above, at[go], left[go], fewer[go], {**low, letter: bound}, high))
            spare = np.maximum(own - bound + 1, 0) - np.maximum(own - high.get(letter, np.iinfo(np.int32).max), 0)
            left = fewer - spare
            go = left >= 0
            todo.append((below, at[go], more[go], left[go], low, {**high, letter: bound - 1}))


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each word and each other word, whether exactly one edit lies between them."""
    a, b = words[:, None, :], others[None, :, :]
    if a.shape[2] == b.shape[2]:
        return (a != b).sum(2) == 1
    short, long = (a, b) if a.shape[2] < b.shape[2] else (b, a)
    start = np.logical_and.accumulate(short == long[..., :-1], 2).sum(2)
    end = np.logical_and.accumulate((short == long[..., 1:])[..., ::-1], 2).sum(2)
    return start + end >= short.shape[2]


def _allowance(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters gained and lost by an edit to a word that is `step` letters longer."""
    return np.full(size, int(step >= 0)), np.full(size, int(step <= 0))


def near_in_box(words: list[str], targets: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all (word, target) that are one edit apart; `targets` have one length."""
    letters = letter_matrix(targets)
    length = letters.shape[1]
    tree = LetterTree(letter_counts(letters), LEAF_WORDS)
    lengths = np.array([len(w) for w in words])
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in (-1, 0, 1):
        group = np.flatnonzero(lengths == length - step)
        if not len(group):
            continue
        own = letter_matrix([words[i] for i in group])
        for leaf, at in tree.reach(letter_counts(own), *_allowance(step, len(own))):
            points = tree.leaves[leaf]
            size = max(1, _AT_ONCE // (len(points) * length))
            for first in range(0, len(at), size):
                part = at[first : first + size]
                one, other = np.nonzero(one_edit_apart(own[part], letters[points]))
                pairs.append((group[part[one]], points[other]))
    return tuple(np.concatenate(x) for x in zip(*pairs))


def upper_trees(words: DataFrame) -> dict[int, LetterTree]:
    """A tree for each word length with more than BOX_WORDS words, laid out by a sample of them.

    SAMPLED of every BOX_WORDS words are read by the driver, about one in 600.
    """
    length = F.length("word")
    crowded = [r["length"] for r in words.groupBy(length.alias("length")).count().filter(F.col("count") > BOX_WORDS).collect()]
    if not crowded:
        return {}
    chosen = F.pmod(F.xxhash64("word"), F.lit(BOX_WORDS)) < SAMPLED
    sample: dict[int, list[str]] = {}
    for row in words.filter(length.isin(crowded) & chosen).select("word").collect():
        sample.setdefault(len(row["word"]), []).append(row["word"])
    return {n: LetterTree(letter_counts(letter_matrix(sorted(found))), SAMPLED) for n, found in sample.items()}


def boxes_to_search(words: DataFrame, trees: dict[int, LetterTree]) -> DataFrame:
    """(length, box, own, word, n): every word with all boxes in reach; `own` marks the one it lies in."""
    single = LetterTree(np.zeros((0, len(LETTERS)), np.int32), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            lengths = np.array([len(w) for w in found])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(letter_matrix([found[i] for i in rows]))
                none, home = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
                for box, at in trees.get(length, single).reach(counts, none, none):
                    home[at] = box
                for step in (-1, 0, 1):
                    for box, at in trees.get(length + step, single).reach(counts, *_allowance(step, len(rows))):
                        reached = batch.take(pa.array(rows[at]))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(at), length + step), pa.int32()),
                                pa.array(np.full(len(at), box), pa.int32()),
                                pa.array((home[at] == box) & (step == 0)),
                                reached.column("word"),
                                reached.column("n"),
                            ],
                            ["length", "box", "own", "word", "n"],
                        )

    return words.select("word", "n").mapInArrow(run, "length int, box int, own boolean, word string, n long")


def _search(rows: pa.Table) -> pa.Table:
    """For each word in reach of a box, how many of the box's words are near, and the most frequent one."""
    targets = rows.filter(rows.column("own")).sort_by("word")  # in code-point order
    near, best = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    if len(targets):
        word, other = near_in_box(rows.column("word").to_pylist(), targets.column("word").to_pylist())
        near = np.bincount(word, minlength=len(rows))
        order = np.lexsort((other, -targets.column("n").to_numpy()[other], word))
        first = order[np.unique(word[order], return_index=True)[1]]
        best[word[first]] = other[first]
    form = pa.array(best, mask=best < 0)
    found = pa.table(
        {
            "word": rows.column("word"),
            "n": rows.column("n"),
            "n_near": pa.array(near, pa.int64()),
            "form": targets.column("word").take(form) if len(targets) else pa.nulls(len(rows), pa.string()),
            "form_n": targets.column("n").take(form) if len(targets) else pa.nulls(len(rows), pa.int64()),
        }
    )
    return found.filter(pa.array((near > 0) | rows.column("own").to_numpy(zero_copy_only=False)))


def with_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Add n_near, form and form_n to a written table of (word, n).

    `form` is the most frequent near word, the first in code-point order among equals, if it is
    at least `ratio` times as frequent as the word.
    """
    searched = boxes_to_search(words, upper_trees(words)).groupBy("length", "box").applyInArrow(_search, "word string, n long, n_near long, form string, form_n long")
    # The smallest struct has the largest count, then the first word.
    candidate = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form"))
    found = searched.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(candidate).alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    return found.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(variant, root): where following the forms ends, for every word that has a form.

    Each round doubles the steps taken. Counts grow along the way, so it ends.
    """
    paths = written(forms.filter("form is not null").select(F.col("word").alias("variant"), F.col("form").alias("root")), "forms")
    while True:
        onward = paths.select(F.col("variant").alias("stop"), F.col("root").alias("next"))
        moved = paths.join(onward, F.col("root") == F.col("stop"), "left").select("variant", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        paths = written(moved, "forms")
        if paths.filter("moved").isEmpty():
            return paths.select("variant", "root")
        paths = paths.drop("moved")


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for every word of the texts.

    Words have at least `min_length` letters and occur at least `min_count` times. `n_near`
    counts the words one edit away. `form` is the most frequent of them if it is `ratio` times
    as frequent, and `root` is where following the forms ends: the word itself if it has none.
    Null and empty texts have no words, repeated rows count again, and an empty table gives an
    empty result.
    """
    words = checkpointed(count_words(documents, min_length, min_count))
    forms = written(with_forms(words, ratio), "words")
    return forms.join(roots(forms), F.col("word") == F.col("variant"), "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
