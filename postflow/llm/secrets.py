"""Find secrets in texts: three fixed patterns, and character Markov models for the rest.

The models are two tables of character transitions, one of random strings and one of ordinary
identifiers, counted from labelled samples. A long token is a secret if the logarithm of the
ratio of its two likelihoods exceeds a bound. Everything runs in SQL expressions.

Spans are struct(start, kind, end) in code points, the end exclusive; `kind` is an index into
KINDS.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{4,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the leftmost non-overlapping matches that `keep(match)` accepts."""
    none = F.array().cast(_SPANS)

    def spans(x: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            found = F.element_at(x["found"], i)
            start = state["at"] + F.length(F.element_at(x["gaps"], i))
            end = start + F.length(found)
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            more = F.when(keep(found), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), more.alias("spans"))

        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(F.sequence(F.lit(1), F.size(x["found"])), start, add, lambda s: s["spans"])

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), F.element_at(F.transform(F.array(parts), spans), 1)).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the three fixed patterns, by start, then kind."""
    whole = lambda _: F.lit(True)
    value_is_long = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6
    return F.array_sort(
        F.concat(_matches(text, ASSIGN, 0, value_is_long), _matches(text, ACCESS, 1, whole), _matches(text, HEX, 2, whole))
    )


def labelled_samples(documents: DataFrame, secret_rows: int = 50_000, ordinary_rows: int = 1_000) -> DataFrame:
    """(token, secret) from about so many rows, chosen by the hash of their id.

    Values that the fixed patterns match are the random strings; the other tokens of at
    least four characters are the ordinary identifiers.
    """
    total = max(1, documents.count())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / F.lit(1e6)
    text = F.col("text")
    either = f"{ASSIGN}|{ACCESS}|{HEX}"
    last_token = lambda m: F.regexp_extract(m, r"([A-Za-z0-9+/_=-]+)$", 1)
    secret = documents.filter((share < secret_rows / total) & text.rlike(either)).select(
        F.explode(F.regexp_extract_all(text, F.lit(either), F.lit(0))).alias("token")
    )
    ordinary = documents.filter(share < ordinary_rows / total).select(
        F.explode(F.regexp_extract_all(F.regexp_replace(text, either, " "), F.lit(IDENTIFIER), F.lit(0))).alias("token")
    )
    return secret.select(last_token(F.col("token")).alias("token"), F.lit(True).alias("secret")).unionByName(
        ordinary.withColumn("secret", F.lit(False))
    )


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, in ALPHABET order, from (token, secret).

    The driver gets one count per label and pair. Pairs never seen count as half a time, so
    without samples every ratio is 0.
    """
    pairs = samples.filter(F.length("token") > 1).select(
        "secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring(F.col("token"), i, F.lit(2)))).alias("pair")
    )
    counts = {(r["secret"], r["pair"]): r["n"] for r in pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()}
    ratios = []
    for a in ALPHABET:
        row = {s: [counts.get((s, a + b), 0) + 0.5 for b in ALPHABET] for s in (True, False)}
        ratios += [math.log(x / sum(row[True])) - math.log(y / sum(row[False])) for x, y in zip(row[True], row[False])]
    return ratios


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much likelier a token is as a random string than as an identifier, in nats."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))
    return F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1),
        F.lit(0.0),
        lambda total, i: total + F.element_at(table, (place(i) - 1) * len(ALPHABET) + place(i + 1)),
    )


def random_spans(text: Column, known: Column, ratios: list[float], bound: float = 10.0) -> Column:
    """Spans of further random-looking tokens that touch none of the `known` spans."""
    found = _matches(text, CANDIDATE, 3, lambda m: log_ratio(m, ratios) > bound)
    return F.filter(found, lambda e: ~F.exists(known, lambda k: (k["start"] < e["end"]) & (e["start"] < k["end"])))


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Return the struct `document` (all input columns), `base` and `spans`.

    `base` holds the spans of the fixed patterns, `spans` also the random-looking tokens.
    Null texts count as empty and have no spans.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    found = rows.withColumn("base", pattern_spans(text))
    return found.withColumn("spans", F.array_sort(F.concat("base", random_spans(text, F.col("base"), ratios))))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by a mark."""

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.concat(state["out"], between, F.lit(mark))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def without_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """The documents with their secrets masked, and n_chars, if there, made to fit."""
    found = find_secrets(documents, ratios)
    text = redacted(F.col("document.text"), F.col("spans"))
    new = {"text": text, "n_chars": F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("document.n_chars")) if "n_chars" in documents.columns else None}
    return found.select(*[(new[c] if c in new else F.col(f"document.`{c}`")).alias(c) for c in documents.columns])
