"""Title statistics: normalized repost keys and per-community term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.codec import utc_day
from postflow.functions.text import nfkc_lower, title_key, title_terms


def with_title_forms(posts: DataFrame) -> DataFrame:
    """Add title_key and the distinct terms of each title (NFKC, lower case)."""
    norm = posts.withColumn("_norm", nfkc_lower(F.col("title")))
    return norm.withColumn("title_key", title_key(F.col("_norm"))).withColumn(
        "terms", F.array_distinct(title_terms(F.col("_norm")))
    ).drop("_norm")


def repeated_titles(posts: DataFrame) -> DataFrame:
    """Normalized titles shared by at least two posts, with their community count."""
    keyed = posts.withColumn("title_key", title_key(nfkc_lower(F.col("title"))))
    return (
        keyed.groupBy("title_key")
        .agg(F.count_distinct("id").alias("n_posts"), F.count_distinct("subreddit").alias("n_subreddits"))
        .where(F.col("n_posts") >= 2)
    )


def top_title_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k terms found in the most titles of each community (ties by term)."""
    terms = (
        posts.where(F.col("subreddit").isNotNull())
        .select("subreddit", F.explode(F.array_distinct(title_terms(nfkc_lower(F.col("title"))))).alias("term"))
        .groupBy("subreddit", "term")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    ranked = Window.partitionBy("subreddit").orderBy(F.col("n_posts").desc(), F.col("term").asc())
    return (
        terms.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("subreddit", "rank", "term", "n_posts")
    )


def trending_terms(posts: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The k title terms of each day that surge most over the `days` days before it.

    `surge` compares the day's posts with the term to the number expected from the term's share
    of the posts before, in units of the root of that number plus one. A day without posts in
    the days before it has no result. Ties go by term.
    """
    dated = posts.select(utc_day("created_utc").alias("day"), "title")
    totals = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_all"))
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    before = totals.select(later.alias("day"), "n_all").groupBy("day").agg(F.sum("n_all").alias("before_all"))
    terms = dated.select("day", F.explode(F.array_distinct(title_terms(nfkc_lower(F.col("title"))))).alias("term"))
    counts = terms.groupBy("term", "day").agg(F.count(F.lit(1)).alias("n_posts"))
    # One row per term and day, so even a term of every title has a short window.
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    usual = counts.withColumn("n_before", F.coalesce(F.sum("n_posts").over(week), F.lit(0)))
    expected = F.col("n_all") * F.col("n_before") / F.col("before_all")
    surge = (F.col("n_posts") - expected) / F.sqrt(expected + 1)
    scored = usual.join(totals.join(before, "day"), "day").withColumn("surge", surge)
    ranked = Window.partitionBy("day").orderBy(F.col("surge").desc(), F.col("term").asc())
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("day", "rank", "term", "n_posts", "surge")
