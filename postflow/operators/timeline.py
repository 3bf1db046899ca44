"""Per-author and time-ordered reports: rankings, sessions, snapshot deltas, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.sequence import carry_forward, previous_in_order

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def top_authors(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most posts (ties by name), with their community count."""
    per_author = posts.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("subreddit").alias("n_subreddits")
    )
    top = per_author.orderBy(F.col("n_posts").desc(), F.col("author").asc()).limit(k)
    ranked = Window.orderBy(F.col("n_posts").desc(), F.col("author").asc())
    return top.withColumn("rank", F.row_number().over(ranked)).select("rank", "author", "n_posts", "n_subreddits")


def author_activity(posts: DataFrame) -> DataFrame:
    """Every account's posts, communities, first/last post time and total score and comments."""
    return posts.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("subreddit").alias("n_subreddits"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
        F.sum("score").cast("bigint").alias("total_score"),
        F.sum("num_comments").cast("bigint").alias("total_comments"),
    )


def author_posting_sessions(posts: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of each account: runs of posts with no pause longer than the gap.

    A post starts a session when the author's previous post is more than
    `gap_micros` earlier; every post then takes the start of the latest session
    begun at or before it. Posts are first counted per (author, time), so the
order is strict. Both scans run in time blocks, so a very active
    account is spread over many tasks.
    """
    timed = (
        posts.where(F.col("author").isNotNull())
        .groupBy("author", "created_utc")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    with_prev = previous_in_order(timed, ["author"], "created_utc")
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_created_utc").isNull()
            | (F.unix_micros("created_utc") - F.unix_micros("prev_created_utc") > gap_micros),
            F.col("created_utc"),
        ),
    )
    assigned = carry_forward(starts, ["author"], "created_utc", "_start", "session_start")
    return assigned.groupBy("author", "session_start").agg(
        F.max("created_utc").alias("session_end"), F.sum("_n").cast("bigint").alias("n_posts")
    )


def snapshot_score_deltas(feed: DataFrame) -> DataFrame:
    """Change of score and comments between consecutive snapshots of each post.

    A post is polled a few times only, so its snapshots fit one task; one shuffle
    by post serves both the removal of copies and the order.
    """
    snaps = feed.select("id", "fetched_at", "score", "num_comments").repartition("id").distinct()
    order = Window.partitionBy("id").orderBy("fetched_at")
    hours = (F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(order))).cast("double") / 3.6e9
    return snaps.select(
        "id",
        "fetched_at",
        "score",
        "num_comments",
        (F.col("score") - F.lag("score").over(order)).cast("int").alias("score_delta"),
        (F.col("num_comments") - F.lag("num_comments").over(order)).cast("int").alias("comments_delta"),
        hours.alias("hours_since_prev"),
    )


def post_times(feed: DataFrame) -> DataFrame:
    """Distinct (community, post id, creation time) triples with a community."""
    return (
        feed.where(F.col("subreddit.display_name").isNotNull())
        .select(F.col("subreddit.display_name").alias("subreddit"), "id", "created_utc")
        .distinct()
    )


def sliding_hour_post_counts(feed: DataFrame, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Distinct posts per community in sliding event-time windows of creation time."""
    counted = (
        post_times(feed)
        .groupBy("subreddit", F.window("created_utc", width, slide).alias("w"))
        .agg(F.count_distinct("id").alias("n_posts"))
    )
    return counted.select("subreddit", F.col("w.start").alias("window_start"), "n_posts")


def hourly_post_counts(feed: DataFrame) -> DataFrame:
    """Distinct posts per community and UTC clock hour of creation (batch form)."""
    counted = (
        post_times(feed)
        .groupBy("subreddit", F.window("created_utc", "1 hour").alias("w"))
        .agg(F.count_distinct("id").alias("n_posts"))
    )
    return counted.select(
        "subreddit", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_posts"
    )


def author_subreddit_switches(posts: DataFrame) -> DataFrame:
    """Per account: posts, and how often a post is in a different community
    than the account's previous post (by creation time), a cross-posting signal.

    Uses the block-wise previous-row scan, so a very active account is spread
    over many tasks. Posts tied in creation time are ordered by id.
    """
    timed = posts.where(F.col("author").isNotNull() & F.col("subreddit").isNotNull()).select(
        "author", "subreddit", "created_utc", "id"
    )
    with_prev = previous_in_order(
        timed, ["author"], "created_utc", carry=["subreddit"], block_width=3_600_000_000, tie_break=["id"]
    )
    switched = F.col("prev_subreddit").isNotNull() & (F.col("prev_subreddit") != F.col("subreddit"))
    return with_prev.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(switched).alias("n_switches"),
        F.count_distinct("subreddit").alias("n_subreddits"),
    )
