"""Operators over raw feed rows (the `submissions` schema).

Feed polls overlap: a post is seen several times with newer score and comment
counts, and overlapping polls repeat whole rows. The snapshot operators pick one
row per post with a rank-1 filter, which Spark limits map-side before the
shuffle on `id`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.codec import encode_json, to_bytes
from postflow.functions.text import WHITE_SPACE_CLASS
from postflow.operators.pick import first_per_key
from postflow.schemas import SUBMISSION, WIRE_FIELDS

SUBMISSION_COLUMNS = [f.name for f in SUBMISSION.fields]


def community(df: DataFrame) -> Column:
    """The community name of a feed row."""
    return df["subreddit"]["display_name"]


def filter_subreddits(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows whose community is one of `names`, ignoring case on both sides.

    A null community never matches. Rows come through unchanged.
    """
    wanted = [F.lower(F.lit(n)) for n in names]
    if not wanted:
        return df.limit(0)
    return df.where(F.lower(F.col("subreddit.display_name")).isin(*wanted))


def project_posts(df: DataFrame, keep: Iterable[str] = ("fetched_at",)) -> DataFrame:
    """The six published fields, author and community lifted out of their objects."""
    return df.select(
        "id",
        "title",
        F.col("author.name").alias("author"),
        "score",
        "num_comments",
        F.col("subreddit.display_name").alias("subreddit"),
        *keep,
    )


def encode_messages(posts: DataFrame, keep: Iterable[str] = (), pretty: bool = False) -> DataFrame:
    """UTF-8 JSON message bytes of projected posts, keys in the wire order, nulls kept."""
    return posts.select(*keep, to_bytes(encode_json(*WIRE_FIELDS, pretty=pretty)).alias("value"))


def rejection_reason() -> Column:
    """Why a feed row cannot be published, or null for a publishable row.

    The first matching reason wins: no id, no community, no fetch time.
    """
    blank = f"^{WHITE_SPACE_CLASS}*$"
    return (
        F.when(F.col("id").isNull() | F.col("id").rlike(blank), F.lit("no_id"))
        .when(
            F.col("subreddit.display_name").isNull() | F.col("subreddit.display_name").rlike(blank),
            F.lit("no_subreddit"),
        )
        .when(F.col("fetched_at").isNull(), F.lit("no_fetch_time"))
    )


def validate_feed_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (valid rows, rejected id/fetched_at/reason rows)."""
    tagged = df.withColumn("_reason", rejection_reason())
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        "id", "fetched_at", F.col("_reason").alias("reason")
    )
    return valid, rejected


def first_snapshots(df: DataFrame) -> DataFrame:
    """One row per post id: its earliest-fetched row, columns unchanged.

    Rows equal in id and fetched_at are copies, so the choice is well defined.
    """
    return first_per_key(df, ["id"], [F.col("fetched_at").asc()])


def latest_snapshots(df: DataFrame) -> DataFrame:
    """One row per post id: its most recently fetched row, flattened.

    author and subreddit are the nested names. The newest row is picked by a
    rank-1 filter, which Spark evaluates partially in every map task before the
    shuffle, so each task sends at most one row per post, however often it was
    polled.
    """
    flat = df.select(
        "id",
        "title",
        F.col("author.name").alias("author"),
        F.col("subreddit.display_name").alias("subreddit"),
        "score",
        "num_comments",
        "created_utc",
        "over_18",
        "fetched_at",
    )
    return first_per_key(flat, ["id"], [F.col("fetched_at").desc()])


def latest_snapshots_counted(df: DataFrame) -> DataFrame:
    """The latest snapshots with n_snapshots, the distinct fetch times of each post."""
    counts = df.groupBy("id").agg(F.count_distinct("fetched_at").alias("n_snapshots"))
    return latest_snapshots(df).join(counts, on="id")
