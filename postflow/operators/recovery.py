"""What the ingest and the producer left behind: unread, lost, outdated and unsent rows.

`offsets` is the offset log of an ingest: per micro-batch and topic partition the next offset
to read (`end_offset`), and whether the micro-batch was `committed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.collection import clock, dedupe_collection
from postflow.operators.feed import latest_snapshots
from postflow.operators.messages import parsed_fields, with_processing_time
from postflow.operators.pick import first_per_key
from postflow.schemas import POST_FIELDS


def committed_offsets(offsets: DataFrame) -> DataFrame:
    """Per topic partition of the log, the next offset to read; null if nothing was committed."""
    committed = F.max(F.when(F.col("committed"), F.col("end_offset")))
    return offsets.groupBy("topic", "partition").agg(committed.alias("committed_offset"))


def consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """How far the ingest trails the newest offset in each partition of the topics it reads.

    A partition without a committed offset counts from its earliest message. `n_unread` counts
    messages, so it is below `lag` where offsets are missing.
    """
    read = messages.select("topic", "partition", "offset").join(offsets.select("topic").distinct(), "topic", "left_semi")
    unread = F.coalesce(F.col("offset") >= F.col("committed_offset"), F.lit(True))
    found = (
        read.join(committed_offsets(offsets), ["topic", "partition"], "left")
        .groupBy("topic", "partition", "committed_offset")
        .agg(F.max("offset").alias("newest_offset"), F.min("offset").alias("oldest"), F.count_if(unread).alias("n_unread"))
    )
    lag = F.greatest(F.col("newest_offset") + 1 - F.coalesce("committed_offset", "oldest"), F.lit(0))
    return found.select("topic", "partition", "committed_offset", "newest_offset", lag.cast("bigint").alias("lag"), "n_unread")


def _lost_messages(messages: DataFrame, offsets: DataFrame, stored: DataFrame, topic: str) -> DataFrame:
    passed = committed_offsets(offsets.where(F.col("topic") == topic)).select("partition", "committed_offset")
    behind = (
        messages.where(F.col("topic") == topic)
        .select("partition", "offset", "timestamp", "value")
        .join(passed, "partition")
        .where("offset < committed_offset")
    )
    known = stored.where(F.col("id").isNotNull()).select("id").distinct()
    return parsed_fields(behind).where(F.col("id").isNotNull()).join(known, "id", "left_anti")


def lost_documents(messages: DataFrame, offsets: DataFrame, stored: DataFrame, topic: str = "reddit") -> DataFrame:
    """Documents of messages that the ingest has passed, but whose post is not in the collection."""
    lost = _lost_messages(messages, offsets, stored, topic)
    return with_processing_time(lost.select("partition", "offset", *POST_FIELDS))


def repaired_documents(
    stored: DataFrame, messages: DataFrame, offsets: DataFrame, feed: DataFrame, topic: str = "reddit"
) -> DataFrame:
    """One document per post: stored once, brought back if it was lost, and current.

    Of repeated documents the newest write stays, and those without id go. Posts that the ingest
    passed without storing come back from their last message and are marked `recovered`. Posts
    of the feed take their values from its newest snapshot, nulls included.
    """
    last = [F.col(c).desc() for c in ("timestamp", "partition", "offset")]
    lost = first_per_key(_lost_messages(messages, offsets, stored, topic), ["id"], last).select(*POST_FIELDS)
    kept = dedupe_collection(stored).select(*POST_FIELDS, "processing_time", F.lit(False).alias("recovered"))
    documents = kept.unionByName(with_processing_time(lost).withColumn("recovered", F.lit(True)))
    values = [c for c in POST_FIELDS if c != "id"]
    newest = latest_snapshots(feed).select("id", F.struct(*values).alias("_newest"))
    current = [F.when(F.col("_newest").isNotNull(), F.col("_newest")[c]).otherwise(F.col(c)).alias(c) for c in values]
    return documents.join(newest, "id", "left").select("id", *current, "processing_time", "recovered")


def without_account(stored: DataFrame, feed: DataFrame, messages: DataFrame, account: str) -> DataFrame:
    """The collection without an account's documents; the other rows stay as they are.

    A post belongs to the account if any feed row, message or document with its id names the
    account as author, in whatever case. That finds documents that have lost their author, too.
    """
    is_theirs = lambda author: F.coalesce(F.lower(author) == F.lower(F.lit(account)), F.lit(False))
    ids = (
        feed.where(is_theirs(F.col("author.name"))).select("id")
        .unionByName(stored.where(is_theirs(F.col("author"))).select("id"))
        .unionByName(parsed_fields(messages.select("value")).where(is_theirs(F.col("author"))).select("id"))
    )
    theirs = ids.where(F.col("id").isNotNull()).distinct()
    return stored.where(~is_theirs(F.col("author"))).join(theirs, "id", "left_anti").select(*stored.columns)


def trace_posts(
    feed: DataFrame, sent: DataFrame, messages: DataFrame, offsets: DataFrame, stored: DataFrame, topic: str = "reddit"
) -> DataFrame:
    """When each post of the feed first reached every stage, and the stage where it stands.

    `stage` is `stored`; `write_lost` if the ingest has passed one of its messages without
    storing it; `unread` if it has landed; `send_lost` if it was only sent; else `not_sent`.

    All tables are counted together by post id, so only one row per post, table and map task is
    shuffled, once.
    """
    columns = {"fetched": "timestamp", "sent": "timestamp", "landed": "timestamp", "stored_at": "timestamp"}
    marks = ("is_fed", "is_sent", "has_landed", "is_passed", "is_stored")

    def seen(rows: DataFrame, column: str, at, **flags) -> DataFrame:
        times = [(at if c == column else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]
        return rows.select("id", *times, *[flags.get(m, F.lit(False)).alias(m) for m in marks])

    yes = F.lit(True)
    passed = committed_offsets(offsets.where(F.col("topic") == topic)).select("partition", "committed_offset")
    landed = messages.where(F.col("topic") == topic).select("partition", "offset", "timestamp", "value")
    landed = parsed_fields(landed.join(passed, "partition", "left"))
    behind = F.coalesce(F.col("offset") < F.col("committed_offset"), F.lit(False))
    sends = sent.where(F.col("topic") == topic).select(F.col("post_id").alias("id"), "sent_at")
    rows = (
        seen(feed, "fetched", F.col("fetched_at"), is_fed=yes)
        .unionByName(seen(sends, "sent", F.col("sent_at"), is_sent=yes))
        .unionByName(seen(landed, "landed", F.col("timestamp"), has_landed=yes, is_passed=behind))
        .unionByName(seen(stored, "stored_at", clock(), is_stored=yes))
    )
    posts = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        *[F.min(c).alias(c) for c in columns], *[F.bool_or(m).alias(m) for m in marks]
    )
    stage = (
        F.when(F.col("is_stored"), "stored")
        .when(F.col("is_passed"), "write_lost")
        .when(F.col("has_landed"), "unread")
        .when(F.col("is_sent"), "send_lost")
        .otherwise("not_sent")
    )
    return posts.where("is_fed").select(
        "id",
        F.col("fetched").alias("first_fetched_at"),
        F.col("sent").alias("first_sent_at"),
        F.col("landed").alias("first_landed_at"),
        F.col("stored_at").alias("first_stored_at"),
        stage.alias("stage"),
    )


def refreshed_scores(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Every document with the score and comment count of its post's newest poll.

    `refreshed_at` is the time of that poll, or null for documents whose post is not in the feed.
    """
    newest = feed.groupBy("id").agg(
        F.max("fetched_at").alias("refreshed_at"),
        F.max_by(F.struct("score", "num_comments"), "fetched_at").alias("_newest"),
    )
    found = F.col("refreshed_at").isNotNull()
    refreshed = {c: F.when(found, F.col("_newest")[c]).otherwise(F.col(c)) for c in ("score", "num_comments")}
    return stored.join(newest, "id", "left").withColumns(refreshed).select(*stored.columns, "refreshed_at")


def failed_sends(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Each payload that was handed to the producer but never reached its topic, once.

    It carries the smallest send_id of its sends and that send's post_id.
    """
    payloads = sent.groupBy("topic", "value").agg(F.min("send_id").alias("send_id"), F.min_by("post_id", "send_id").alias("post_id"))
    arrived = landed.where(F.col("value").isNotNull()).select("topic", "value").distinct()
    return payloads.join(arrived, ["topic", "value"], "left_anti").select(
        "send_id", "post_id", "topic", F.lit(None).cast("binary").alias("key"), "value"
    )
