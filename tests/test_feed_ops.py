"""Feed operators on small built rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from postflow.operators.feed import (
    filter_subreddits,
    first_snapshots,
    latest_snapshots_counted,
    project_posts,
    validate_feed_rows,
)
from postflow.schemas import SUBMISSION

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    return spark.createDataFrame(rows, SUBMISSION)


def row(pid, hours, community="HarborLights", author="a", score=1):
    return (pid, f"t {pid}", None if author is None else (author,), score, 0,
            None if community is None else (community,), T0, False, "", T0 + dt.timedelta(hours=hours))


def test_filter_ignores_case_on_both_sides(spark):
    df = feed(spark, [row("1", 0, "HarborLights"), row("2", 0, "harborLIGHTS"), row("3", 0, "Other"),
                      row("4", 0, None), row("5", 0, " HarborLights")])
    for names in (["harborlights"], ["HARBORLIGHTS"], ["HarborLights"]):
        assert sorted(r.id for r in filter_subreddits(df, names).collect()) == ["1", "2"]


def test_project_lifts_nested_names(spark):
    out = project_posts(feed(spark, [row("1", 0, author=None), row("2", 0, community=None)])).collect()
    assert [(r.id, r.author, r.subreddit) for r in sorted(out)] == [("1", None, "HarborLights"), ("2", "a", None)]


def test_snapshots_pick_first_and_latest(spark):
    rows = [row("1", 5, score=5), row("1", 1, score=1), row("1", 1, score=1), row("1", 3, score=3), row("2", 2, score=9)]
    df = feed(spark, rows)
    first = {r.id: r.score for r in first_snapshots(df).collect()}
    latest = {r.id: (r.score, r.n_snapshots) for r in latest_snapshots_counted(df).collect()}
    assert first == {"1": 1, "2": 9}
    assert latest == {"1": (5, 3), "2": (9, 1)}


def test_validation_reasons_in_order(spark):
    rows = [row(None, 0), row("  ", 0), row("3", 0, community=None), row("4", 0, community=" \t"), row("5", 0, author=None)]
    df = feed(spark, rows).union(feed(spark, [row("6", 0)]).withColumn("fetched_at", F.lit(None).cast("timestamp")))
    valid, rejected = validate_feed_rows(df)
    assert sorted((r.id or "", r.reason) for r in rejected.collect()) == [
        ("", "no_id"), ("  ", "no_id"), ("3", "no_subreddit"), ("4", "no_subreddit"), ("6", "no_fetch_time")]
    assert [r.id for r in valid.collect()] == ["5"]
