"""Operators over the document collection and its reconciliation with the topic and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.codec import utc_day
from postflow.operators.messages import POSITION, parsed_fields
from postflow.operators.pick import first_per_key
from postflow.schemas import POST_FIELDS



def clock() -> F.Column:
    """A document's batch clock, whichever job version wrote it."""
    return F.coalesce(F.col("processing_time"), F.col("time_stamp"))


def normalize_timestamps(stored: DataFrame) -> DataFrame:
    """Every document with its clock in processing_time; legacy marks older writes."""
    others = [c for c in stored.columns if c not in ("processing_time", "time_stamp")]
    return stored.select(
        *others,
        clock().alias("processing_time"),
        F.col("processing_time").isNull().alias("legacy"),
    )


def dedupe_collection(stored: DataFrame) -> DataFrame:
    """One document per post id: the newest write (clock, then _id); no-id documents dropped."""
    docs = stored.where(F.col("id").isNotNull()).withColumn("_clock", clock())
    newest = first_per_key(docs, ["id"], [F.col("_clock").desc(), F.col("_id").desc()])
    return newest.select("_id", *POST_FIELDS, F.col("_clock").alias("processing_time"))


def upsert_posts(messages: DataFrame, stored: DataFrame, topic: str = "reddit") -> DataFrame:
    """Merge parsed topic messages into the collection by post id.

    Ids found in the topic take their newest message (timestamp, partition,
    offset); the others keep their newest stored document. Messages without id
    are left out; `messages_without_id` has them.
    """
    parsed = parsed_fields(
        messages.where(F.col("topic") == topic).select("topic", "partition", "offset", "timestamp", "value")
    ).where(F.col("id").isNotNull())
    order = [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]
    from_topic = first_per_key(parsed, ["id"], order).select(*POST_FIELDS, F.lit("topic").alias("source"))
    kept = (
        dedupe_collection(stored)
        .join(from_topic.select("id"), on="id", how="left_anti")
        .select(*POST_FIELDS, F.lit("collection").alias("source"))
    )
    return from_topic.select(*POST_FIELDS, "source").unionByName(kept)


def messages_without_id(messages: DataFrame, topic: str = "reddit") -> DataFrame:
    """Position and payload of the topic's messages that name no post."""
    rows = messages.where(F.col("topic") == topic).select(*POSITION, "value")
    return parsed_fields(rows).where(F.col("id").isNull()).select(*POSITION, "value")


def collection_topic_reconciliation(messages: DataFrame, stored: DataFrame, topic: str = "reddit") -> DataFrame:
    """Per post id: copies in the topic versus documents in the collection, with a status."""
    in_topic = (
        parsed_fields(messages.where(F.col("topic") == topic).select("value"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    in_store = stored.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_documents"))
    both = in_topic.join(in_store, on="id", how="full_outer").select(
        "id",
        F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        F.coalesce("n_documents", F.lit(0)).alias("n_documents"),
    )
    status = (
        F.when(F.col("n_documents") == 0, "missing")
        .when(F.col("n_messages") == 0, "extra")
        .when(F.col("n_documents") == F.col("n_messages"), "ok")
        .when(F.col("n_documents") > F.col("n_messages"), "over")
        .otherwise("under")
    )
    return both.withColumn("status", status)


def collection_freshness(messages: DataFrame, stored: DataFrame, topic: str = "reddit") -> DataFrame:
    """Per community: the newest stored document's clock, the newest parsed
    message timestamp in the topic, and how far the collection lags behind."""
    in_topic = (
        parsed_fields(messages.where(F.col("topic") == topic).select("timestamp", "value"))
        .where(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.max("timestamp").alias("last_message"))
    )
    in_store = (
        stored.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.max(clock()).alias("last_stored"))
    )
    both = in_topic.join(in_store, "subreddit", "full_outer")
    lag = (F.unix_micros("last_message") - F.unix_micros("last_stored")).cast("double") / 1e6
    return both.select("subreddit", "last_stored", "last_message", lag.alias("lag_seconds"))


def unpublished_submissions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed posts whose id was never parsed from any topic message."""
    published = parsed_fields(messages.select("value")).where(F.col("id").isNotNull()).select("id").distinct()
    firsts = feed.groupBy("id").agg(
        F.min_by(F.col("subreddit.display_name"), F.col("fetched_at")).alias("subreddit"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return firsts.join(published, on="id", how="left_anti")


def export_frame(stored: DataFrame) -> DataFrame:
    """Documents as exported: clock coalesced into processing_time, plus its UTC day."""
    others = [c for c in stored.columns if c not in ("processing_time", "time_stamp")]
    return stored.select(*others, clock().alias("processing_time")).withColumn("day", utc_day("processing_time"))


def write_by_subreddit_and_day(exported: DataFrame, path: str) -> None:
    """Overwrite `path` with one folder per (subreddit, day).

    Folder names cannot tell an empty name from a missing one, so the folders
    are named by `community` ("r-" and the name) and `processing_day`, and the
    files keep both columns as they are.

    A rebalance on (subreddit, day) lets adaptive execution size the write
    tasks: small folders share a task, and a busy community-day is split over
    several tasks instead of landing in one.
    """
    (
        exported.hint("rebalance", "subreddit", "day")
        .withColumn("community", F.concat(F.lit("r-"), F.col("subreddit")))
        .withColumn("processing_day", F.col("day"))
        .write.mode("overwrite")
        .partitionBy("community", "processing_day")
        .parquet(path)
    )
