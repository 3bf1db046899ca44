"""Streaming reports over the feed and the topic.

Each runs a real Structured Streaming query over the tables read as a file
stream, writes to a sink in a fresh run folder and returns what the sink holds.
Stateful steps keep their state in the checkpoint, so a restart continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.codec import payload_bytes
from postflow.operators.delivery import latency_pairs
from postflow.schemas import ENVELOPE, SEND_LOG, SUBMISSION
from postflow.session import run_folder, table_path
from postflow.sources.collection import read_collection, write_batch_folder, write_collection
from postflow.sources.feed import read_submissions
from postflow.sources.files import stream_files
from postflow.sources.topic import read_topic
from postflow.streaming.changelog import changelog_writer, current_table
from postflow.streaming.dedupe import first_seen
from postflow.streaming.runner import run_until_caught_up, start_stream

AVAILABLE_NOW = {"availableNow": True}


def _forgetting(stream: DataFrame, column: str, lateness: str | None) -> DataFrame:
    """`stream` with a watermark on `column`, if there is a lateness.

    Without one, rows count however late they land, and the state stays for good. With one,
    state that old is dropped, and so are the rows that land later.
    """
    return stream if lateness is None else stream.withWatermark(column, lateness)


def _append(path: str):
    return lambda batch, batch_id: write_collection(batch, "file", path, mode="append")


def read_feed_with_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the landed feed with the declared schema into a folder, unchanged."""
    run = run_folder(spark, "feed-copy")
    feed = read_submissions(spark, table_path(tables, "submissions"), streaming=True)
    run_until_caught_up(start_stream(feed, _append(f"{run}/out"), f"{run}/checkpoint", AVAILABLE_NOW))
    return read_collection(spark, f"{run}/out", SUBMISSION)


def read_topic_envelopes(spark: SparkSession, tables: str, topic: str = "reddit") -> DataFrame:
    """Subscribe to one topic from its earliest message; envelope rows unchanged."""
    run = run_folder(spark, "topic-copy")
    stream = read_topic(spark, topic, "file", table_path(tables, "messages"))
    run_until_caught_up(start_stream(stream, _append(f"{run}/out"), f"{run}/checkpoint", AVAILABLE_NOW))
    return read_collection(spark, f"{run}/out", ENVELOPE)


def first_seen_stream(stream: DataFrame, keys, order, columns, out: str, checkpoint: str):
    """Run first-seen deduplication of `stream`, appending new rows to `out`."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_collection(rows.select(*columns), "file", out, mode="append")

    return start_stream(first_seen(stream, keys, order), handle, checkpoint, AVAILABLE_NOW)


def new_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Each post of the feed stream once, as its first-seen snapshot."""
    run = run_folder(spark, "new-submissions")
    feed = read_submissions(spark, table_path(tables, "submissions"), streaming=True)
    columns = [f.name for f in SUBMISSION.fields]
    run_until_caught_up(first_seen_stream(feed, ["id"], ["fetched_at"], columns, f"{run}/out", f"{run}/checkpoint"))
    return read_collection(spark, f"{run}/out", SUBMISSION)


def dedupe_topic_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The topic stream with exact repeat payloads dropped (earliest copy kept).

    The state key is the payload's SHA-256 per topic; a null payload is keyed
    by its own position, so every one of them passes.
    """
    run = run_folder(spark, "dedupe-topic")
    path = table_path(tables, "messages")
    stream = stream_files(spark, "parquet", path, ENVELOPE).drop("timestampType")
    payload_key = F.coalesce(
        F.sha2(F.col("value"), 256),
        F.concat(F.lit("null:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")),
    )
    columns = ["key", "value", "topic", "partition", "offset", "timestamp"]
    q = first_seen_stream(
        stream.withColumn("_payload", payload_key),
        ["topic", "_payload"],
        ["timestamp", "partition", "offset"],
        columns,
        f"{run}/out",
        f"{run}/checkpoint",
    )
    run_until_caught_up(q)
    schema = T.StructType([f for f in ENVELOPE.fields if f.name != "timestampType"])
    return read_collection(spark, f"{run}/out", schema)


def running_posts_per_subreddit(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct posts per community, the full table re-emitted after every batch."""
    run = run_folder(spark, "running-posts")
    feed = read_submissions(spark, table_path(tables, "submissions"), streaming=True)
    counts = (
        feed.where(F.col("subreddit.display_name").isNotNull())
        .select(F.col("subreddit.display_name").alias("subreddit"), "id")
        .dropDuplicates(["subreddit", "id"])
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    q = start_stream(counts, changelog_writer(f"{run}/log"), f"{run}/checkpoint", AVAILABLE_NOW, "complete")
    run_until_caught_up(q)
    schema = T.StructType([T.StructField("subreddit", T.StringType()), T.StructField("n_posts", T.LongType())])
    return current_table(spark, f"{run}/log", schema, ["subreddit"])


HOURLY = T.StructType(
    [
        T.StructField("subreddit", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_posts", T.LongType()),
    ]
)


def hourly_counts_stream(feed: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct new posts per community in hourly windows of creation time, as
    an update-mode streaming aggregate.

    Rows may land in any order. A deduplication, whose state holds post ids, drops repeat
    polls. `lateness` bounds that state: rows that land later behind the newest creation time
    are dropped.
    """
    named = feed.where(F.col("subreddit.display_name").isNotNull())
    return (
        _forgetting(named.select(F.col("subreddit.display_name").alias("subreddit"), "id", "created_utc"), "created_utc", lateness)
        .dropDuplicates(["subreddit", "id", "created_utc"])
        .groupBy("subreddit", F.window("created_utc", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select("subreddit", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_posts")
    )


def hourly_counts(spark: SparkSession, landing: str, run: str, lateness: str | None = None, files_per_batch=None) -> DataFrame:
    """Run the hourly counts over a feed landing folder; return the current table."""
    feed = read_submissions(spark, landing, streaming=True, max_files_per_trigger=files_per_batch)
    q = start_stream(hourly_counts_stream(feed, lateness), changelog_writer(f"{run}/log"), f"{run}/checkpoint",
                     AVAILABLE_NOW, "update")
    run_until_caught_up(q)
    return current_table(spark, f"{run}/log", HOURLY, ["subreddit", "window_start"])


def hourly_posts_per_subreddit(spark: SparkSession, tables: str, lateness: str | None = None) -> DataFrame:
    """Distinct new posts per community in hourly windows of creation time, as a stream."""
    return hourly_counts(spark, table_path(tables, "submissions"), run_folder(spark, "hourly-posts"), lateness)


def topic_throughput_per_minute(
    spark: SparkSession, tables: str, lateness: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Messages and payload bytes per topic and minute of producer time, as a stream."""
    run = run_folder(spark, "throughput")
    stream = stream_files(spark, "parquet", table_path(tables, "messages"), ENVELOPE, maxFilesPerTrigger=files_per_batch)
    counts = (
        _forgetting(stream, "timestamp", lateness)
        .groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum(F.coalesce(payload_bytes("value"), F.lit(0))).cast("bigint").alias("n_bytes"),
        )
        .select("topic", F.col("w.start").alias("window_start"), "n_messages", "n_bytes")
    )
    q = start_stream(counts, changelog_writer(f"{run}/log"), f"{run}/checkpoint", AVAILABLE_NOW, "update")
    run_until_caught_up(q)
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("n_messages", T.LongType()),
            T.StructField("n_bytes", T.LongType()),
        ]
    )
    return current_table(spark, f"{run}/log", schema, ["topic", "window_start"])


def delivery_latency(
    spark: SparkSession, tables: str, lateness: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Sends joined with their landed copies as two streams; latency per delivery."""
    run = run_folder(spark, "latency")
    read = lambda name, schema: stream_files(spark, "parquet", table_path(tables, name), schema, maxFilesPerTrigger=files_per_batch)
    sends = _forgetting(read("send_log", SEND_LOG), "sent_at", lateness)
    landed = _forgetting(read("messages", ENVELOPE), "timestamp", lateness)
    pairs = latency_pairs(sends, landed)
    run_until_caught_up(start_stream(pairs, _append(f"{run}/out"), f"{run}/checkpoint", AVAILABLE_NOW))
    schema = T.StructType(
        [
            T.StructField("send_id", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("latency_us", T.LongType()),
        ]
    )
    return read_collection(spark, f"{run}/out", schema)


ALERT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("from_fetched_at", T.TimestampType()),
        T.StructField("from_score", T.IntegerType()),
        T.StructField("to_fetched_at", T.TimestampType()),
        T.StructField("to_score", T.IntegerType()),
    ]
)


def rising_posts(earlier: DataFrame, later: DataFrame, gain: int = 50, span_s: int = 3600) -> DataFrame:
    """Posts whose score grows by at least `gain` between two polls at most `span_s` seconds apart.

    `earlier` and `later` are two streams of the same feed. Polls meet in any order of landing,
    so the state keeps them all. They meet by post and by stretch of time: however often a post
    is polled, a poll is compared only with those of its own stretch and the next.
    """
    stretch = F.floor(F.unix_micros("fetched_at") / F.lit(span_s * 1_000_000))
    before = earlier.select(
        F.col("id").alias("from_id"),
        F.col("fetched_at").alias("from_fetched_at"),
        F.col("score").alias("from_score"),
        F.explode(F.array(stretch, stretch + 1)).alias("from_stretch"),
    )
    after = later.select(
        "id",
        "title",
        F.col("subreddit.display_name").alias("subreddit"),
        F.col("fetched_at").alias("to_fetched_at"),
        F.col("score").alias("to_score"),
        stretch.alias("to_stretch"),
    )
    apart = F.unix_micros("to_fetched_at") - F.unix_micros("from_fetched_at")
    rises = (
        (F.col("id") == F.col("from_id"))
        & (F.col("to_stretch") == F.col("from_stretch"))
        & apart.between(0, span_s * 1_000_000)
        & (F.col("to_score").cast("bigint") - F.col("from_score") >= gain)
    )
    return before.join(after, rises).select(*ALERT.names).dropDuplicates(["id"])


def rising_alerts(spark: SparkSession, landing: str, run: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a feed landing folder and return one alert for each rising post.

    An alert comes in the micro-batch that completes its pair of polls. A restart on the same
    run folder repeats none.
    """
    read = lambda: read_submissions(spark, landing, streaming=True, max_files_per_trigger=files_per_batch)
    sink = lambda batch, batch_id: write_batch_folder(batch, f"{run}/alerts", batch_id)
    run_until_caught_up(start_stream(rising_posts(read(), read()), sink, f"{run}/checkpoint", AVAILABLE_NOW))
    return read_collection(spark, f"{run}/alerts", ALERT).select(*ALERT.names)


def rising_post_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One alert for each post of the feed stream whose score climbs fast."""
    return rising_alerts(spark, table_path(tables, "submissions"), run_folder(spark, "rising"))


LATE_ROW = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
    ]
)
_MARK = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_event", T.TimestampType())])


def late_row_writer(out: str, marks: str, lateness_s: int = 3600, window: str = "1 hour"):
    """A `foreachBatch` handler reporting rows that an event-time windowed
    aggregation with this lateness would drop.

    The watermark of a micro-batch is the newest creation time seen in earlier
    batches minus the lateness, as Spark computes it; a row is late when the
    end of its window is at or before that watermark. Each batch records its
    newest creation time under `marks`, so a restart sees the same watermark.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_collection(spark, marks, _MARK).where(F.col("batch_id") < batch_id)
        newest = seen.agg(F.max("max_event")).first()[0]
        batch = batch.persist()
        try:
            if newest is not None:
                w = F.window("created_utc", window)
                late = (
                    batch.withColumn("_w", w)
                    .withColumn("watermark", F.lit(newest) - F.expr(f"INTERVAL {int(lateness_s)} SECONDS"))
                    .where(F.col("_w.end") <= F.col("watermark"))
                    .select(
                        F.lit(batch_id).cast("bigint").alias("batch_id"),
                        "id",
                        F.col("subreddit.display_name").alias("subreddit"),
                        "created_utc",
                        "fetched_at",
                        F.col("_w.start").alias("window_start"),
                        F.col("_w.end").alias("window_end"),
                        "watermark",
                    )
                )
                write_batch_folder(late, out, batch_id)
            top = batch.agg(F.max("created_utc")).first()[0]
            mark = spark.createDataFrame([(int(batch_id), top)], _MARK)
            write_batch_folder(mark.coalesce(1), marks, batch_id)
        finally:
            batch.unpersist()

    return handle


def late_arrivals(spark: SparkSession, landing: str, run: str, lateness_s: int = 3600, files_per_batch: int = 1) -> DataFrame:
    """Stream a feed landing folder and return the rows that land behind the watermark."""
    feed = read_submissions(spark, landing, streaming=True, max_files_per_trigger=files_per_batch)
    q = start_stream(feed, late_row_writer(f"{run}/late", f"{run}/marks", lateness_s), f"{run}/checkpoint", AVAILABLE_NOW)
    run_until_caught_up(q)
    return read_collection(spark, f"{run}/late", LATE_ROW).select(*[f.name for f in LATE_ROW.fields])
