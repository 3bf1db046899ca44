"""Per-community reports over the feed.

Most reports start from one row per post (its latest snapshot). Aggregates
are grouped hash aggregates, combined map-side, so a community holding a large
share of the feed never lands whole in one task; top-k reports filter a
ranking window, which Spark turns into a per-partition group limit before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.codec import utc_day

DISTINCT_AUTHOR_RSD = 0.01


def posts_per_subreddit(posts: DataFrame) -> DataFrame:
    """Posts, distinct authors and adult-marked posts per community (null is a group)."""
    return posts.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("author").alias("n_authors"),
        F.count_if(F.col("over_18")).alias("n_over_18"),
    )


def top_posts_per_subreddit(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring posts of each community (score desc, nulls last, id asc)."""
    ranked = Window.partitionBy("subreddit").orderBy(F.col("score").desc_nulls_last(), F.col("id").asc())
    return (
        posts.where(F.col("subreddit").isNotNull())
        .select("subreddit", "id", "title", "author", "score", "num_comments")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("subreddit", "rank", "id", "title", "author", "score", "num_comments")
    )


def subreddit_daily_engagement(posts: DataFrame) -> DataFrame:
    """Per community and UTC creation day: posts, total and mean score, total comments."""
    daily = (
        posts.where(F.col("subreddit").isNotNull())
        .withColumn("day", utc_day("created_utc"))
        .groupBy("subreddit", "day")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum("score").cast("bigint").alias("total_score"),
            F.sum("num_comments").cast("bigint").alias("total_comments"),
        )
    )
    return daily.withColumn("avg_score", F.col("total_score") / F.col("n_posts"))


def activity_by_hour_of_day(posts: DataFrame) -> DataFrame:
    """Posts and mean latest score per community and UTC hour of day (0 to 23),
    to place publishing around each community's busy hours."""
    hour = F.pmod(F.floor(F.unix_seconds("created_utc") / F.lit(3600)), F.lit(24)).cast("int")
    return (
        posts.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit", hour.alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score"))
    )


def cumulative_daily_posts(posts: DataFrame) -> DataFrame:
    """Posts per community and creation day with the running total up to that day.

    The running sum is a window over the per-day table, which holds at most one
    row per community and calendar day.
    """
    daily = (
        posts.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit", utc_day("created_utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    running = Window.partitionBy("subreddit").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_posts", F.sum("n_posts").over(running))


def score_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of latest score per community.

    `percentile_approx` is a mergeable sketch: each returned value is a score
    of the community whose rank is within n/accuracy of the exact one.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    out = (
        posts.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
    )
    return out.select(
        "subreddit",
        "n_posts",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def distinct_authors_approx(feed: DataFrame, rsd: float = DISTINCT_AUTHOR_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per community.

    The sketch has a fixed size per group and merges map-side, so its cost is
    a single pass at any volume.
    """
    return (
        feed.where(F.col("subreddit.display_name").isNotNull())
        .groupBy(F.col("subreddit.display_name").alias("subreddit"))
        .agg(F.approx_count_distinct(F.col("author.name"), rsd).cast("bigint").alias("n_authors_est"))
    )


def feed_delay_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of how long after creation a post is first fetched."""
    per_post = (
        feed.where(F.col("subreddit.display_name").isNotNull())
        .groupBy(F.col("subreddit.display_name").alias("subreddit"), "id")
        .agg(F.min_by("created_utc", "fetched_at").alias("created_utc"), F.min("fetched_at").alias("first"))
        .withColumn(
            "delay",
            (F.unix_micros("first") - F.unix_micros("created_utc")).cast("double") / 1e6,
        )
    )
    out = per_post.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("_q"),
    )
    return out.select(
        "subreddit", "n_posts", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds")
    )


def feed_quality_summary(feed: DataFrame) -> DataFrame:
    """Per community as spelled in the feed: rows, posts, exact repeats, rows
    without author, and rows fetched more than a day after creation.

    Rows of one post with the same fetch time are copies of each other, so the
    shuffle carries neither titles nor bodies.
    """
    per_copy = (
        feed.select(
            F.col("subreddit.display_name").alias("subreddit"),
            "id",
            "fetched_at",
            (F.col("author").isNull() | F.col("author.name").isNull()).alias("_no_author"),
            (F.col("fetched_at") > F.col("created_utc") + F.expr("INTERVAL 24 HOURS")).alias("_late"),
        )
        .groupBy("subreddit", "id", "fetched_at", "_no_author", "_late")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return per_copy.groupBy("subreddit").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count_distinct("id").alias("n_posts"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.sum(F.when(F.col("_no_author"), F.col("_copies")).otherwise(0)).cast("bigint").alias("n_no_author"),
        F.sum(F.when(F.col("_late"), F.col("_copies")).otherwise(0)).cast("bigint").alias("n_refetched"),
    )


def posts_outside_known(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Feed communities whose name matches no known community, ignoring case."""
    names = known.select(F.lower("display_name").alias("_lname")).distinct()
    volume = (
        feed.where(F.col("subreddit.display_name").isNotNull())
        .groupBy(F.col("subreddit.display_name").alias("subreddit"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_posts"))
    )
    return volume.join(names, F.lower(volume["subreddit"]) == names["_lname"], "left_anti")


def posts_with_community_info(posts: DataFrame, known: DataFrame) -> DataFrame:
    """Latest post snapshots with their community's subscribers and adult flag."""
    info = known.select(
        F.col("display_name").alias("subreddit"), "subscribers", F.col("over18").alias("community_over18")
    )
    return posts.join(info, on="subreddit", how="left").select(
        "id", "subreddit", "score", "num_comments", "over_18", "subscribers", "community_over18"
    )


def subreddit_overlap(posts: DataFrame) -> DataFrame:
    """Shared authors and Jaccard similarity of author sets for community pairs.

    Authors with the same set of communities are collapsed first, so the pairs
    are formed once per distinct community set with a weight, not per author.
    """
    memberships = posts.where(F.col("author").isNotNull() & F.col("subreddit").isNotNull()).select(
        "author", "subreddit"
    ).distinct()
    sizes = memberships.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n_authors"))
    sets = (
        memberships.groupBy("author")
        .agg(F.array_sort(F.collect_list("subreddit")).alias("subs"))
        .where(F.size("subs") >= 2)
        .groupBy("subs")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    a = sets.select("subs", "weight", F.posexplode("subs").alias("ia", "subreddit_a"))
    pairs = a.select(
        "weight",
        "subreddit_a",
        F.explode(F.slice("subs", F.col("ia") + 2, F.size("subs"))).alias("subreddit_b"),
    )
    shared = pairs.groupBy("subreddit_a", "subreddit_b").agg(F.sum("weight").cast("bigint").alias("n_shared"))
    sa = sizes.select(F.col("subreddit").alias("subreddit_a"), F.col("n_authors").alias("na"))
    sb = sizes.select(F.col("subreddit").alias("subreddit_b"), F.col("n_authors").alias("nb"))
    out = shared.join(sa, "subreddit_a").join(sb, "subreddit_b")
    return out.select(
        "subreddit_a",
        "subreddit_b",
        "n_shared",
        (F.col("n_shared") / (F.col("na") + F.col("nb") - F.col("n_shared"))).alias("jaccard"),
    )
