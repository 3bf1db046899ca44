"""Forecast the score that a post will reach from its first hours in the feed."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.learn import held_out

FEATURES = ["level", "comments", "age", "first_level", "first_age", "growth", "n_polls"]


def log_scale(x: Column) -> Column:
    """sign(x) * ln(1 + |x|): scores of all sizes and signs on one scale."""
    return F.signum(x) * F.log1p(F.abs(x))


def early_polls(feed: DataFrame, hours: int = 6) -> DataFrame:
    """What the polls of each post's first hours show, one row per post that has any."""
    age = (F.unix_micros("fetched_at") - F.unix_micros("created_utc")) / 3.6e9
    early = feed.select("id", age.alias("age"), F.col("score").cast("double"), F.col("num_comments").cast("double"))
    poll = F.struct("age", "score", "num_comments")
    polls = early.where(F.col("age") <= hours).groupBy("id").agg(
        F.min(poll).alias("first"), F.max(poll).alias("last"), F.count_distinct("age").cast("double").alias("n_polls")
    )
    per_hour = (F.col("last.score") - F.col("first.score")) / F.greatest(F.col("last.age") - F.col("first.age"), F.lit(0.1))
    found = {
        "level": log_scale(F.col("last.score")),
        "comments": log_scale(F.col("last.num_comments")),
        "age": F.col("last.age"),
        "first_level": log_scale(F.col("first.score")),
        "first_age": F.col("first.age"),
        "growth": log_scale(per_hour),
        "n_polls": F.col("n_polls"),
    }
    return polls.select("id", *[F.coalesce(c, F.lit(0.0)).alias(name) for name, c in found.items()])


def final_scores(feed: DataFrame, hours: int = 12) -> DataFrame:
    """(id, final) of the posts whose newest poll is at least so many hours after their creation."""
    newest = feed.groupBy("id").agg(F.max_by(F.struct("created_utc", "fetched_at", "score"), "fetched_at").alias("last"))
    age = F.unix_micros("last.fetched_at") - F.unix_micros("last.created_utc")
    return newest.where((age >= hours * 3_600_000_000) & F.col("last.score").isNotNull()).select("id", F.col("last.score").alias("final"))


def forecast_scores(feed: DataFrame, rounds: int = 20) -> DataFrame:
    """(id, forecast) for every post with a poll in its first six hours.

    Boosted trees learn how far posts climb after their early polls, from mature posts that are
    not held out. Without any such post the forecast is the score of the last early poll.
    """
    early = early_polls(feed)
    climb = (log_scale(F.col("final")) - F.col("level")).alias("climb")
    known = early.where(~held_out(F.col("id"))).join(final_scores(feed), "id").select(*FEATURES, climb)
    back = lambda y: F.signum(y) * F.expm1(F.abs(y))
    if known.isEmpty():
        return early.select("id", back(F.col("level")).alias("forecast"))
    trees = GBTRegressor(labelCol="climb", maxIter=rounds, maxDepth=4, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(known)
    return model.transform(early).select("id", back(F.col("level") + F.col("prediction")).alias("forecast"))
