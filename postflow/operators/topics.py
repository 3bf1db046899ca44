"""Topics of short texts: latent Dirichlet allocation by online variational Bayes.

Every iteration reads all texts. Tasks infer the topics of many texts of the same length at a
time, Spark adds up how often each topic used each term, and the model moves towards these
sums. The model has a fixed number of terms, so its size does not depend on the texts. Every
text starts from the same guess, so its topics do not depend on the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SETTLED = 1e-3  # mean change of a text's topic weights at which its inference ends
DELAY, DECAY = 1024, 0.51  # later iterations move the model less
SLICE = 8192  # terms at once, so that they stay in a processor's cache
UNUSED = 1e-9
SHORT = 64  # terms of a text up to which single precision is exact enough to settle


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive x, by the asymptotic series at x + 4."""
    y, q = x + 4, x * (x + 3)
    inverse = 1 / y
    square = inverse * inverse
    series = inverse / 2 + square * (1 / 12 - square * (1 / 120 - square / 252))
    return y * np.exp(-series - (2 * x + 3) * (2 * q + 2) / (q * (q + 2)))


def infer(beta: np.ndarray, prior: float) -> np.ndarray:
    """Topic weights (topics, texts) of texts of equal length.

    `beta` (topics, places, texts) has each topic's weight of the term at each place.
    """
    settled = np.full((beta.shape[0], beta.shape[2]), prior, beta.dtype)
    weights, at = np.ones_like(settled), np.arange(beta.shape[2])
    waiting = np.ones(len(at), bool)
    while waiting.any():
        theta = exp_digamma(weights)
        share = 1 / np.einsum("knd,kd->nd", beta, theta)
        last, weights = weights, prior + theta * np.einsum("knd,nd->kd", beta, share)
        done = waiting & (np.abs(weights - last).mean(0) < SETTLED)
        settled[:, at[done]] = weights[:, done]
        waiting &= ~done
        if 4 * waiting.sum() < 3 * len(waiting):
            beta, weights, at = beta[:, :, waiting], weights[:, waiting], at[waiting]
            waiting = np.ones(len(at), bool)
    return settled


def _inferred(terms: pa.Array, model: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, terms (places, texts), their weights in the model, and topic weights, slice by slice."""
    sizes = terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    single = model.astype(np.float32)
    starts, flat = np.cumsum(sizes) - sizes, terms.flatten().to_numpy(zero_copy_only=False)
    for n in np.unique(sizes[sizes > 0]).tolist():
        same = np.flatnonzero(sizes == n)
        for first in range(0, len(same), max(1, SLICE // n)):
            rows = same[first : first + max(1, SLICE // n)]
            table = flat[starts[rows] + np.arange(n)[:, None]]
            beta = single[:, table] if n <= SHORT else model[:, table]
            yield rows, table, beta, infer(beta, 1 / len(model))


def term_uses(texts: DataFrame, model: np.ndarray) -> np.ndarray:
    """How often each topic used each term in all texts, as the model sees them."""
    topics, features = model.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.shape)
        for batch in batches:
            found, uses = [np.zeros(0, np.int64)], [np.zeros((topics, 0))]
            for _, table, beta, weights in _inferred(batch.column(0), model):
                shares = beta * exp_digamma(weights)[:, None]
                found.append(table.ravel())
                uses.append((shares / shares.sum(0)).reshape(topics, -1))
            term, use = np.concatenate(found), np.concatenate(uses, 1)
            for topic in range(topics):
                total[topic] += np.bincount(term, use[topic], features)
        used = np.flatnonzero(total.any(0))
        columns = [pa.array(used), *map(pa.array, total[:, used])]
        yield pa.RecordBatch.from_arrays(columns, ["term", *[f"t{i}" for i in range(topics)]])

    names = [f"t{i}" for i in range(topics)]
    counted = texts.select("features").mapInArrow(run, ", ".join(["term long", *[f"{n} double" for n in names]]))
    sums = counted.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toArrow()  # a row for each term of the model
    uses = np.zeros(model.shape)
    uses[:, sums["term"].to_numpy()] = [sums[n].to_numpy() for n in names]
    return uses


def fit(texts: DataFrame, topics: int, iterations: int, features: int, seed: int) -> np.ndarray:
    """The weight of every term in every topic. `texts` has the terms' numbers, below `features`, in column features."""
    weights = np.random.default_rng(seed).gamma(100, 1 / 100, (topics, features))
    model = lambda: exp_digamma(weights) / exp_digamma(weights.sum(1, keepdims=True))
    for iteration in range(1, iterations + 1):
        step = (DELAY + iteration) ** -DECAY
        uses = term_uses(texts, model())
        # Terms that no text has would make all topics equally large, and the first to grow would take every text.
        weights = np.where(uses.any(0), (1 - step) * weights + step * (1 / topics + uses), UNUSED)
    return model()


def assign(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """`texts` with the main topic of each and its share; both are null for texts without terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic, share = np.full(len(batch), -1, np.int32), np.zeros(len(batch))
            for rows, _, _, weights in _inferred(batch.column("features"), model):
                topic[rows], share[rows] = weights.argmax(0), weights.max(0) / weights.sum(0)
            columns = [pa.array(topic, mask=topic < 0), pa.array(share, mask=topic < 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "topic", "topic_weight"])

    added = [T.StructField("topic", T.IntegerType()), T.StructField("topic_weight", T.DoubleType())]
    return texts.mapInArrow(run, T.StructType([*texts.schema.fields, *added]))
