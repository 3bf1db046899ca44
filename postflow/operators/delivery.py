"""Reconciliation of the producer's send log with the messages that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_report(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Delivered copies per (topic, partition) and failed sends per topic.

    Sends and messages match on exact (topic, value) bytes, copies counted:
    with s sends and l landed copies of a payload, all l are delivered in their
    partitions and max(s - l, 0) failed. Both tables are read once and counted
    together by payload digest, first per partition, so that a payload sent very
    often is a few rows by the time its counts meet.
    """
    payload = ["topic", F.sha2("value", 256).alias("payload")]
    no_partition = F.lit(None).cast("int").alias("partition")
    sends = sent.where(F.col("value").isNotNull()).select(*payload, no_partition, F.lit(1).alias("s"), F.lit(0).alias("l"))
    copies = landed.where(F.col("value").isNotNull()).select(*payload, "partition", F.lit(0).alias("s"), F.lit(1).alias("l"))
    counted = sends.unionByName(copies).groupBy("topic", "payload", "partition").agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    per_payload = counted.groupBy("topic", "payload").agg(
        F.sum("s").alias("s"),
        F.sum("l").alias("l"),
        F.collect_list(F.when(F.col("l") > 0, F.struct("partition", F.lit("delivered").alias("status"), F.col("l").alias("n")))).alias("landed"),
    )
    failed = F.struct(no_partition, F.lit("failed").alias("status"), F.greatest(F.col("s") - F.col("l"), F.lit(0)).alias("n"))
    outcomes = per_payload.where("s > 0").select("topic", F.inline(F.concat("landed", F.array(failed))))
    return (
        outcomes.where("n > 0").groupBy("topic", "partition", "status").agg(F.sum("n").cast("bigint").alias("n_messages"))
    )


def latency_pairs(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Each send paired with every landed copy of its payload that arrived within
    [sent_at - 1 minute, sent_at + 1 hour]; latency in microseconds.

    Works on batch and on streaming inputs (a stream-stream inner join whose
    time bound lets Spark drop old state once watermarks pass). Payloads are compared
    by their SHA-256, so a stream's state holds no payloads.
    """
    digest = F.sha2("value", 256)
    s = sent.select("send_id", F.col("topic").alias("s_topic"), digest.alias("s_value"), "sent_at")
    m = landed.select("topic", "partition", "offset", digest.alias("value"), "timestamp")
    cond = (
        (s["s_topic"] == m["topic"])
        & (s["s_value"] == m["value"])
        & (m["timestamp"] >= s["sent_at"] - F.expr("INTERVAL 1 MINUTE"))
        & (m["timestamp"] <= s["sent_at"] + F.expr("INTERVAL 1 HOUR"))
    )
    return s.join(m, cond, "inner").select(
        "send_id",
        "topic",
        "partition",
        "offset",
        (F.unix_micros("timestamp") - F.unix_micros("sent_at")).alias("latency_us"),
    )
