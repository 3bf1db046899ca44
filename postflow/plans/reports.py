"""Batch reports over the feed, the topic backlog and the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators import collection as coll
from postflow.operators import community, delivery, feed, forecast, learn, messages, recovery, similarity, timeline, titles
from postflow.plans.ingest import as_documents
from postflow.plans.publish import MAIN_TOPIC, file_publisher
from postflow.session import read_table, run_folder, written
from postflow.sources.collection import read_collection, write_collection

FILTER_NAMES = ("harborlights", "QUILLANDINK")
ERASED_ACCOUNT = "harbor_relay_bot"


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "submissions")


def _posts(spark: SparkSession, tables: str) -> DataFrame:
    return feed.latest_snapshots(_feed(spark, tables))


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "messages")


# --- feed rows ----------------------------------------------------------------


def filter_subreddits(spark: SparkSession, tables: str) -> DataFrame:
    return feed.filter_subreddits(_feed(spark, tables), FILTER_NAMES)


def project_posts(spark: SparkSession, tables: str) -> DataFrame:
    return feed.project_posts(_feed(spark, tables))


def encode_post_messages(spark: SparkSession, tables: str) -> DataFrame:
    return feed.encode_messages(feed.project_posts(_feed(spark, tables)), keep=["id", "fetched_at"])


def validate_feed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected feed rows with their reason.

    They are written to a rejects folder; the valid rows are published to a
    topic folder beside it.
    """
    valid, rejected = feed.validate_feed_rows(_feed(spark, tables))
    run = run_folder(spark, "validated")
    file_publisher(MAIN_TOPIC, f"{run}/topic")(feed.encode_messages(feed.project_posts(valid)), 0)
    write_collection(rejected, "file", f"{run}/rejected", mode="overwrite")
    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return read_collection(spark, f"{run}/rejected", schema)


def latest_snapshot_per_post(spark: SparkSession, tables: str) -> DataFrame:
    return feed.latest_snapshots_counted(_feed(spark, tables))


def snapshot_score_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return timeline.snapshot_score_deltas(_feed(spark, tables))


def feed_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    return community.feed_quality_summary(_feed(spark, tables))


def posts_outside_known_subreddits(spark: SparkSession, tables: str) -> DataFrame:
    return community.posts_outside_known(_feed(spark, tables), read_table(spark, tables, "subreddits"))


def distinct_authors_approx(spark: SparkSession, tables: str) -> DataFrame:
    return community.distinct_authors_approx(_feed(spark, tables))


def feed_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return community.feed_delay_quantiles(_feed(spark, tables))


def sliding_hour_post_counts(spark: SparkSession, tables: str) -> DataFrame:
    return timeline.sliding_hour_post_counts(_feed(spark, tables))


# --- posts (latest snapshots) ---------------------------------------------------


def posts_per_subreddit(spark: SparkSession, tables: str) -> DataFrame:
    return community.posts_per_subreddit(_posts(spark, tables))


def top_posts_per_subreddit(spark: SparkSession, tables: str) -> DataFrame:
    return community.top_posts_per_subreddit(_posts(spark, tables))


def top_authors(spark: SparkSession, tables: str) -> DataFrame:
    return timeline.top_authors(_posts(spark, tables))


def author_activity(spark: SparkSession, tables: str) -> DataFrame:
    return timeline.author_activity(_posts(spark, tables))


def author_posting_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return timeline.author_posting_sessions(_posts(spark, tables))


def author_subreddit_switches(spark: SparkSession, tables: str) -> DataFrame:
    return timeline.author_subreddit_switches(_posts(spark, tables))


def subreddit_daily_engagement(spark: SparkSession, tables: str) -> DataFrame:
    return community.subreddit_daily_engagement(_posts(spark, tables))


def subreddit_activity_by_hour_of_day(spark: SparkSession, tables: str) -> DataFrame:
    return community.activity_by_hour_of_day(_posts(spark, tables))


def cumulative_daily_posts(spark: SparkSession, tables: str) -> DataFrame:
    return community.cumulative_daily_posts(_posts(spark, tables))


def score_quantiles_per_subreddit(spark: SparkSession, tables: str) -> DataFrame:
    return community.score_quantiles(_posts(spark, tables))


def posts_with_community_info(spark: SparkSession, tables: str) -> DataFrame:
    return community.posts_with_community_info(_posts(spark, tables), read_table(spark, tables, "subreddits"))


def subreddit_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return community.subreddit_overlap(_posts(spark, tables))


def repeated_titles(spark: SparkSession, tables: str) -> DataFrame:
    return titles.repeated_titles(_posts(spark, tables))


def top_title_terms_per_subreddit(spark: SparkSession, tables: str) -> DataFrame:
    return titles.top_title_terms(_posts(spark, tables))


def trending_title_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The ten title terms of each day that are used far more often than in the week before."""
    return titles.trending_terms(_posts(spark, tables))


def near_duplicate_titles(spark: SparkSession, tables: str) -> DataFrame:
    return similarity.near_duplicate_pairs(_posts(spark, tables))


def repost_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return similarity.repost_clusters(_posts(spark, tables))


def nsfw_title_classifier(spark: SparkSession, tables: str) -> DataFrame:
    return learn.score_adult_posts(_posts(spark, tables))


def forecast_post_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The score that each post will reach, as its first hours in the feed suggest."""
    return forecast.forecast_scores(_feed(spark, tables))


def title_topic_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return learn.title_topics(_posts(spark, tables))


# --- topic backlog -------------------------------------------------------------


def parse_messages(spark: SparkSession, tables: str) -> DataFrame:
    return messages.parse_messages(_messages(spark, tables))


def decode_message_text(spark: SparkSession, tables: str) -> DataFrame:
    return messages.decode_messages(_messages(spark, tables))


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined messages with their reason, written to a quarantine folder;
    the clean ones are written on to a collection folder."""
    clean, bad = messages.split_messages(_messages(spark, tables))
    run = run_folder(spark, "quarantine")
    write_collection(bad, "file", f"{run}/quarantine", mode="overwrite")
    write_collection(as_documents(clean), "file", f"{run}/collection", mode="append")
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    return read_collection(spark, f"{run}/quarantine", schema)


def parse_failure_rate(spark: SparkSession, tables: str) -> DataFrame:
    return messages.parse_failure_rate(_messages(spark, tables))


def duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    return messages.duplicate_messages(_messages(spark, tables))


def topic_partition_summary(spark: SparkSession, tables: str) -> DataFrame:
    return messages.topic_partition_summary(_messages(spark, tables))


def topic_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return messages.topic_offset_gaps(_messages(spark, tables))


def message_size_summary(spark: SparkSession, tables: str) -> DataFrame:
    return messages.message_size_summary(_messages(spark, tables))


def latest_message_per_post(spark: SparkSession, tables: str) -> DataFrame:
    return messages.latest_message_per_post(_messages(spark, tables))


def delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    return delivery.delivery_report(read_table(spark, tables, "send_log"), _messages(spark, tables))


def republish_failed_sends(spark: SparkSession, tables: str) -> DataFrame:
    """Payloads that never reached their topic, each sent to it again in a topic folder of this run."""
    sent = read_table(spark, tables, "send_log")
    failed = written(recovery.failed_sends(sent, _messages(spark, tables)), "failed-sends")
    file_publisher(None, f"{run_folder(spark, 'republished')}/topic")(failed, 0)
    return failed


def ingest_consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    return recovery.consumer_lag(read_table(spark, tables, "ingest_offsets"), _messages(spark, tables))


# --- collection -----------------------------------------------------------------


def _stored(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_posts")


def dedupe_collection(spark: SparkSession, tables: str) -> DataFrame:
    """The collection collapsed to one document per post, rewritten to a new folder."""
    run = run_folder(spark, "dedupe-collection")
    kept = coll.dedupe_collection(_stored(spark, tables))
    write_collection(kept, "file", f"{run}/collection", mode="overwrite")
    return read_collection(spark, f"{run}/collection", kept.schema)


def normalize_collection_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    return coll.normalize_timestamps(_stored(spark, tables))


def upsert_posts_into_collection(spark: SparkSession, tables: str) -> DataFrame:
    """The collection merged with the main topic by post id, written to a new folder.

    Messages that name no post are set aside in a folder beside it.
    """
    run = run_folder(spark, "upsert")
    merged = coll.upsert_posts(_messages(spark, tables), _stored(spark, tables))
    write_collection(coll.messages_without_id(_messages(spark, tables)), "file", f"{run}/without-id", mode="overwrite")
    write_collection(merged, "file", f"{run}/collection", mode="overwrite")
    return read_collection(spark, f"{run}/collection", merged.schema)


def collection_topic_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return coll.collection_topic_reconciliation(_messages(spark, tables), _stored(spark, tables))


def collection_freshness(spark: SparkSession, tables: str) -> DataFrame:
    return coll.collection_freshness(_messages(spark, tables), _stored(spark, tables))


def unpublished_submissions(spark: SparkSession, tables: str) -> DataFrame:
    return coll.unpublished_submissions(_feed(spark, tables), _messages(spark, tables))


def export_collection_by_subreddit(spark: SparkSession, tables: str) -> DataFrame:
    """Write the collection in folders by community and day; return what reads back."""
    run = run_folder(spark, "export")
    exported = coll.export_frame(_stored(spark, tables))
    coll.write_by_subreddit_and_day(exported, f"{run}/export")
    return read_collection(spark, f"{run}/export", exported.schema).select(*exported.columns)


def recover_lost_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that the ingest passed without storing them, appended to a collection folder.

    With that folder part of the collection, a second run finds nothing to recover.
    """
    offsets = read_table(spark, tables, "ingest_offsets")
    lost = recovery.lost_documents(_messages(spark, tables), offsets, _stored(spark, tables))
    run = run_folder(spark, "recovered")
    write_collection(lost, "file", f"{run}/collection", mode="append")
    return read_collection(spark, f"{run}/collection", lost.schema)


def refresh_collection_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The collection with scores from the newest polls, rewritten to a new folder."""
    refreshed = recovery.refreshed_scores(_stored(spark, tables), _feed(spark, tables))
    run = run_folder(spark, "refreshed")
    write_collection(refreshed, "file", f"{run}/collection", mode="overwrite")
    return read_collection(spark, f"{run}/collection", refreshed.schema)


def _rewritten(documents: DataFrame, job: str) -> DataFrame:
    """`documents` as a collection in a new folder, read back from there."""
    path = f"{run_folder(documents.sparkSession, job)}/collection"
    write_collection(documents, "file", path, mode="overwrite")
    return read_collection(documents.sparkSession, path, documents.schema)


def repair_collection(spark: SparkSession, tables: str) -> DataFrame:
    """The collection with one complete, current document per post, rewritten to a new folder."""
    offsets = read_table(spark, tables, "ingest_offsets")
    repaired = recovery.repaired_documents(_stored(spark, tables), _messages(spark, tables), offsets, _feed(spark, tables))
    return _rewritten(repaired, "repaired")


def erase_account_from_collection(spark: SparkSession, tables: str) -> DataFrame:
    """The collection without the posts of an account that asked for erasure, in a new folder."""
    kept = recovery.without_account(_stored(spark, tables), _feed(spark, tables), _messages(spark, tables), ERASED_ACCOUNT)
    return _rewritten(kept, "erased")


def trace_posts_through_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Where every post of the feed stands between its first poll and its stored document."""
    sent, offsets = read_table(spark, tables, "send_log"), read_table(spark, tables, "ingest_offsets")
    return recovery.trace_posts(_feed(spark, tables), sent, _messages(spark, tables), offsets, _stored(spark, tables))
