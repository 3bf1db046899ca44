"""Operators over topic messages (the envelope schema).

Parsing is permissive, as the ingest job needs it: every message yields one
row, junk yields all-null fields. Quarantine is the strict counterpart that
names why a payload cannot yield a well-typed post.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.codec import parse_post, payload_bytes, to_text
from postflow.operators.pick import first_per_key
from postflow.operators.sequence import previous_in_order
from postflow.schemas import POST_FIELDS

POSITION = ["topic", "partition", "offset"]


def flatten(df: DataFrame, column: str = "data") -> DataFrame:
    """Expand a struct column into top-level columns, dropping everything else."""
    return df.select(f"{column}.*")


def with_processing_time(df: DataFrame, name: str = "processing_time", at=None) -> DataFrame:
    """Stamp rows with the micro-batch clock (one value per batch, kept when the
    batch replays), or with the fixed time `at`."""
    return df.withColumn(name, F.current_timestamp() if at is None else F.lit(at).cast("timestamp"))


def parsed_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the six post fields parsed from the payload; the envelope columns stay."""
    parsed = df.withColumn("_post", parse_post(to_text(F.col(value))))
    return parsed.select(*df.columns, *[F.col("_post")[c].alias(c) for c in POST_FIELDS])


def parse_messages(df: DataFrame) -> DataFrame:
    """Position of each message plus its six parsed post fields."""
    return parsed_fields(df).select(*POSITION, *POST_FIELDS)


def decode_messages(df: DataFrame) -> DataFrame:
    """Position, payload text (invalid bytes as U+FFFD) and payload size in bytes."""
    return df.select(
        *POSITION,
        to_text(F.col("value")).alias("text"),
        payload_bytes("value").cast("int").alias("n_bytes"),
    )


def all_fields_null() -> F.Column:
    """True when none of the six parsed fields has a value."""
    cond = F.lit(True)
    for c in POST_FIELDS:
        cond = cond & F.col(c).isNull()
    return cond


# --- strict payload classification -----------------------------------------

_STRING_KEYS = ("id", "title", "author", "subreddit")
_INT_KEYS = ("score", "num_comments")
_INT32 = (-(2**31), 2**31 - 1)
_JSON_WS = " \t\n\r"


def _reject_constant(name: str):
    raise ValueError(name)


def payload_problem(value: bytes | None) -> str | None:
    """Why a payload cannot yield a well-typed post, or None when it can.

    The first matching reason wins: empty, invalid_utf8, not_object, no_fields,
    bad_type. Strict JSON is required (no single quotes, NaN, or trailing text).
    """
    if value is None or len(value) == 0:
        return "empty"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "empty" if value.strip(b" \t\n\r\x0b\x0c") == b"" else "invalid_utf8"
    if text.strip(_JSON_WS + "\x0b\x0c") == "":
        return "empty"
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    present = [k for k in _STRING_KEYS + _INT_KEYS if k in obj]
    if not present:
        return "no_fields"
    for k in present:
        v = obj[k]
        if v is None:
            continue
        if k in _STRING_KEYS and not isinstance(v, str):
            return "bad_type"
        if k in _INT_KEYS and (
            isinstance(v, bool) or not isinstance(v, int) or not _INT32[0] <= v <= _INT32[1]
        ):
            return "bad_type"
    return None


@F.pandas_udf(T.StringType())
def payload_problem_udf(values: pd.Series) -> pd.Series:
    """Arrow-batched `payload_problem` over a binary column."""
    return values.map(lambda v: payload_problem(None if v is None else bytes(v)))


def classify_messages(df: DataFrame) -> DataFrame:
    """Add `reason`: null for a clean payload, else why it is quarantined."""
    return df.withColumn("reason", payload_problem_udf(F.col("value")))


def split_messages(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean messages, quarantined position/reason/value rows)."""
    tagged = classify_messages(df)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "value")
    return clean, bad


# --- backlog statistics -------------------------------------------------------


def parse_failure_rate(df: DataFrame) -> DataFrame:
    """Per topic partition: messages, messages parsing to nothing, and their share."""
    parsed = parsed_fields(df.select(*POSITION, "value"))
    out = parsed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(all_fields_null()).alias("n_all_null"),
    )
    return out.withColumn("share", F.col("n_all_null") / F.col("n_messages"))


def duplicate_messages(df: DataFrame) -> DataFrame:
    """Payloads that landed more than once in one topic (exact bytes)."""
    return (
        df.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_distinct("partition").alias("n_partitions"),
        )
        .where(F.col("copies") >= 2)
    )


def topic_partition_summary(df: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets, time range, null payloads."""
    out = df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
    )
    return out.select(
        "topic",
        "partition",
        "n_messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("n_missing"),
        "min_timestamp",
        "max_timestamp",
        "n_null_values",
    )


def message_size_summary(df: DataFrame) -> DataFrame:
    """Per topic: messages, null payloads, and total, largest and mean payload bytes."""
    size = payload_bytes("value")
    return df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("avg_bytes"),
    )


def latest_message_per_post(df: DataFrame) -> DataFrame:
    """Log-compacted view: per parsed post id, its newest message.

    Newest is the greatest (timestamp, topic, partition, offset).
    """
    parsed = parsed_fields(df.select(*POSITION, "timestamp", "value")).where(F.col("id").isNotNull())
    order = [F.col(c).desc() for c in ("timestamp", "topic", "partition", "offset")]
    newest = first_per_key(parsed, ["id"], order)
    return newest.select(*POST_FIELDS, *POSITION, "timestamp")


def first_copy_per_payload(df: DataFrame) -> DataFrame:
    """Batch form of payload deduplication: null payloads all kept; otherwise,
    per (topic, value), the copy with the smallest (timestamp, partition, offset)."""
    cols = df.columns
    nulls = df.where(F.col("value").isNull())
    order = [F.col("timestamp").asc(), F.col("partition").asc(), F.col("offset").asc()]
    firsts = first_per_key(df.where(F.col("value").isNotNull()), ["topic", "value"], order)
    return nulls.select(*cols).unionByName(firsts.select(*cols))


def topic_offset_gaps(df: DataFrame, block_width: int = 1 << 16) -> DataFrame:
    """Maximal runs of offsets missing inside each topic partition's backlog.

    Consecutive distinct offsets come from a block-wise scan, so a partition
    holding most of the backlog is still spread over many tasks.
    """
    offsets = df.select("topic", "partition", "offset").distinct()
    with_prev = previous_in_order(offsets, ["topic", "partition"], "offset", block_width=block_width)
    gaps = with_prev.where(F.col("prev_offset").isNotNull() & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("n_offsets"),
    )
