"""The message topic: subscribe as a stream or read as a batch, and publish to it."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schemas import ENVELOPE
from postflow.sources.files import read_files, stream_files

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def topic_read_options(
    topic: str,
    bootstrap_servers: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_topic(
    spark: SparkSession,
    topic: str,
    transport: str = "file",
    path: str | None = None,
    streaming: bool = True,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Envelope rows of one topic, from its earliest retained message.

    Kafka: the subscribed topic. File: Parquet envelope rows under `path`
    (a folder or one file), keeping only rows of `topic`; `max_per_trigger`
    caps files per micro-batch and a vanished file is skipped unless
    `fail_on_data_loss`.
    """
    if transport == "kafka":
        opts = topic_read_options(topic, bootstrap_servers, starting_offsets, fail_on_data_loss, max_per_trigger)
        opts.update(options)
        if streaming:
            return spark.readStream.format("kafka").options(**opts).load()
        opts.pop("maxOffsetsPerTrigger", None)
        return spark.read.format("kafka").options(**opts).load()
    if transport != "file":
        raise ValueError(f"unknown transport {transport!r}")
    if starting_offsets != "earliest":
        raise ValueError("a file topic is always read from its earliest file")
    file_opts = {"ignoreMissingFiles": str(not fail_on_data_loss).lower(), **options}
    if streaming:
        df = stream_files(spark, "parquet", path, ENVELOPE, maxFilesPerTrigger=max_per_trigger, **file_opts)
    else:
        df = read_files(spark, "parquet", path, ENVELOPE, **file_opts)
    return df.where(F.col("topic") == F.lit(topic))


def topic_write_options(
    topic: str | None,
    bootstrap_servers: str,
    acks: str = "all",
    retries: int = 4,
    retry_backoff_ms: int = 100,
) -> dict[str, str]:
    """Options of Spark's Kafka sink: every replica acknowledges, failed sends retry."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        **({"topic": topic} if topic is not None else {}),
        "kafka.acks": str(acks),
        "kafka.retries": str(retries),
        "kafka.retry.backoff.ms": str(retry_backoff_ms),
    }


def as_envelopes(messages: DataFrame, topic: str | None, n_partitions: int = 1) -> DataFrame:
    """Envelope rows for key/value messages written to a file topic.

    Partition follows the key's hash, or the value's for keyless messages; the
    offset is left to the broker and stays null in a file topic.
    """
    key = messages["key"] if "key" in messages.columns else F.lit(None).cast("binary")
    return messages.select(
        key.alias("key"),
        F.col("value"),
        (F.col("topic") if topic is None else F.lit(topic)).alias("topic"),
        F.pmod(F.xxhash64(F.coalesce(key, F.col("value"))), F.lit(n_partitions)).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic(
    messages: DataFrame,
    topic: str | None,
    transport: str = "file",
    path: str | None = None,
    bootstrap_servers: str | None = None,
    acks: str = "all",
    retries: int = 4,
    retry_backoff_ms: int = 100,
    n_partitions: int = 1,
    write=None,
) -> None:
    """Publish key/value rows (key optional) to `topic`. At least once.

    Without a topic, each message goes to the one that its column `topic` names.

    Kafka: the producer itself retries `retries` times, `retry_backoff_ms`
    apart, and waits for `acks`. File: the append is retried the same way.
    `write` replaces the file append (a hook for custom stores).
    """
    if transport == "kafka":
        opts = topic_write_options(topic, bootstrap_servers, acks, retries, retry_backoff_ms)
        cols = ["value"] + (["key"] if "key" in messages.columns else []) + (["topic"] if topic is None else [])
        messages.select(*cols).write.format("kafka").options(**opts).save()
        return
    if transport != "file":
        raise ValueError(f"unknown transport {transport!r}")
    rows = as_envelopes(messages, topic, n_partitions)
    append = write or (lambda df: df.write.mode("append").parquet(path))
    for attempt in range(retries + 1):
        try:
            append(rows)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(retry_backoff_ms / 1000.0)
