"""Rising posts, trending terms, forecasts and repairs of the collection, against plain Python and their own laws."""

import math
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from postflow.operators import forecast, recovery
from postflow.plans import reports, streams
from postflow.session import read_table
from postflow.sources.topic import as_envelopes, topic_write_options
from tests.helpers import SUBMISSION_ARROW, land, submission
from tests.test_whole_table_checks import latest_posts, norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def _rising(rows):
    """Ids with two polls at most an hour apart between which the score grows by 50."""
    polls = defaultdict(set)
    for r in rows:
        polls[r["id"]].add((r["fetched_at"], r["score"]))
    hour = timedelta(hours=1)
    return {i for i, p in polls.items() if any(timedelta(0) <= b - a <= hour and y - x >= 50 for a, x in p for b, y in p)}


def test_rising_posts_of_the_whole_feed(spark, tables):
    rows = pq.read_table(f"{tables}/submissions.parquet", columns=["id", "fetched_at", "score"]).to_pylist()
    alerts = streams.rising_post_alerts(spark, tables).collect()
    assert Counter(a.id for a in alerts) == Counter(_rising(rows))
    for a in alerts:
        assert timedelta(0) <= a.to_fetched_at - a.from_fetched_at <= timedelta(hours=1) and a.to_score - a.from_score >= 50


# Made-up polls: exactly an hour and exactly 50 apart; too slow; too little; falling; late to land; repeated.
POLLS = [
    submission("edge", 60, score=1),
    submission("slow", 0, score=0),
    submission("late", 5000, score=90),
    submission("edge", 120, score=51),
    submission("slow", 60.1, score=500),
    submission("small", 0, score=0),
    submission("small", 30, score=49),
    submission("falls", 0, score=90),
    submission("falls", 10, score=0),
    submission("late", 4990, score=-10),
    submission("edge", 120, score=51),
    submission("edge", 150, score=200),
]


@pytest.mark.parametrize("cuts", [[12], [4, 4, 4], [1, 10, 1]])
@pytest.mark.parametrize("backwards", [False, True])
def test_any_cut_alerts_once_for_the_same_posts(spark, tmp_path, cuts, backwards):
    rows = POLLS[::-1] if backwards else POLLS
    for n, size in enumerate(cuts):
        start = sum(cuts[:n])
        land(f"{tmp_path}/feed", f"{n}.parquet", rows[start : start + size], SUBMISSION_ARROW, 1_700_000_000 + n)
    alerts = streams.rising_alerts(spark, f"{tmp_path}/feed", f"{tmp_path}/run", files_per_batch=1)
    assert sorted(a.id for a in alerts.collect()) == ["edge", "late"]


def test_restart_alerts_for_no_post_twice(spark, tmp_path):
    land(f"{tmp_path}/feed", "0.parquet", POLLS[:4], SUBMISSION_ARROW, 1_700_000_000)
    assert [a.id for a in streams.rising_alerts(spark, f"{tmp_path}/feed", f"{tmp_path}/run").collect()] == ["edge"]
    land(f"{tmp_path}/feed", "1.parquet", POLLS[4:], SUBMISSION_ARROW, 1_700_000_001)
    assert sorted(a.id for a in streams.rising_alerts(spark, f"{tmp_path}/feed", f"{tmp_path}/run").collect()) == ["edge", "late"]


def test_trending_terms_match_a_plain_count(spark, tables):
    n_all, n_term = Counter(), defaultdict(Counter)
    for post in latest_posts(tables):
        day = post["created_utc"].date()
        n_all[day] += 1
        n_term[day].update(set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", norm(post["title"]))))
    want = {}
    for day, counts in n_term.items():
        week = [day - timedelta(days=d) for d in range(1, 8)]
        before = sum(n_all[d] for d in week)
        if before:
            expected = {t: n_all[day] * sum(n_term[d][t] for d in week if d in n_term) / before for t in counts}
            surges = [(-(n - expected[t]) / math.sqrt(expected[t] + 1), t, n) for t, n in counts.items()]
            want |= {(day, i + 1): (t, n, pytest.approx(-s)) for i, (s, t, n) in enumerate(sorted(surges)[:10])}
    got = {(r.day, r.rank): (r.term, r.n_posts, r.surge) for r in reports.trending_title_terms(spark, tables).collect()}
    assert got == want


def test_forecasts_come_near_the_final_scores(spark, tables):
    feed = read_table(spark, tables, "submissions")
    found = reports.forecast_post_scores(spark, tables).toPandas().set_index("id")["forecast"]
    early = feed.where("fetched_at <= created_utc + interval 6 hours").select("id").distinct().toPandas()["id"]
    assert sorted(found.index) == sorted(early) and found.map(math.isfinite).all()
    final = forecast.final_scores(feed).where(F.col("id").rlike("[0-5]$")).toPandas().set_index("id")["final"]
    scale = lambda x: math.copysign(math.log1p(abs(x)), x)
    errors = [abs(scale(found[i]) - scale(final[i])) for i in final.index if i in found.index]
    assert len(errors) < 50 or sum(errors) / len(errors) <= 0.9


def test_forecast_without_mature_posts_is_the_last_early_score(spark, tmp_path):
    path = land(str(tmp_path), "feed.parquet", [submission("a", 10, score=-3), submission("a", 20, score=7)], SUBMISSION_ARROW, 1_700_000_000)
    assert [(r.id, round(r.forecast, 6)) for r in forecast.forecast_scores(spark.read.parquet(path)).collect()] == [("a", 7.0)]


def test_a_second_repair_changes_nothing(spark, tables):
    messages, offsets, feed = (read_table(spark, tables, t) for t in ("messages", "ingest_offsets", "submissions"))
    once = reports.repair_collection(spark, tables)
    recovered = once.where("recovered")
    assert recovered.where("processing_time is null").isEmpty() and recovered.select("processing_time").distinct().count() <= 1
    stored = once.drop("recovered").withColumns({"_id": F.col("id"), "time_stamp": F.lit(None).cast("timestamp")})
    twice = recovery.repaired_documents(stored, messages, offsets, feed)
    assert twice.where("recovered").isEmpty() and twice.count() == once.count()
    assert twice.drop("recovered").exceptAll(once.drop("recovered")).isEmpty()


def test_a_second_erasure_removes_nothing(spark, tables):
    feed, messages = (read_table(spark, tables, t) for t in ("submissions", "messages"))
    once = reports.erase_account_from_collection(spark, tables)
    assert 0 < once.count() < read_table(spark, tables, "stored_posts").count()
    assert recovery.without_account(once, feed, messages, reports.ERASED_ACCOUNT).count() == once.count()


def test_messages_can_name_their_own_topic(spark):
    rows = spark.createDataFrame([("one", b"x"), ("two", b"y")], "topic string, value binary")
    assert [r.topic for r in as_envelopes(rows, None).collect()] == ["one", "two"]
    assert [r.topic for r in as_envelopes(rows, "three").collect()] == ["three", "three"]
    assert "topic" not in topic_write_options(None, "broker:9092")
