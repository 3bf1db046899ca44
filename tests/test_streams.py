"""Stream scenarios: backlog, resume, empty batches, write errors, expired input,
duplicates, overlapping polls, rate caps and failed publishes."""

import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postflow.operators.delivery import delivery_report
from postflow.schemas import ENVELOPE, SEND_LOG
from postflow.sources.topic import read_topic
from postflow.streaming.runner import run_until_caught_up
from tests.helpers import ENVELOPE_ARROW, SUBMISSION_ARROW, land, message, submission

NOW = {"availableNow": True}


def payload(pid: str) -> bytes:
    return ('{"id": "%s", "title": "t", "author": "a", "score": 1, "num_comments": 2, "subreddit": "s"}' % pid).encode()


def topic_files(folder, batches):
    for i, ids in enumerate(batches):
        land(folder, f"m{i:03d}.parquet", [message(100 * i + j, None if p is None else payload(p)) for j, p in enumerate(ids)],
             ENVELOPE_ARROW, 1_700_000_000 + i)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="postflow-stream-")


def feed_files(folder, batches):
    for i, rows in enumerate(batches):
        land(folder, f"f{i:03d}.parquet", rows, SUBMISSION_ARROW, 1_700_000_000 + i)


def test_delivery_report_finds_withheld_messages(spark):
    sends = [(i, f"p{i}", "reddit", payload(f"p{i}"), None) for i in range(10)]
    landed = [(None, payload(f"p{i}"), "reddit", i % 2, i, None, 0) for i in range(10) if i % 5 != 0]
    landed.append((None, payload("p1"), "reddit", 1, 99, None, 0))
    landed.append((None, payload("stranger"), "reddit", 0, 98, None, 0))
    report = delivery_report(spark.createDataFrame(sends, SEND_LOG), spark.createDataFrame(landed, ENVELOPE))
    got = {(r.partition, r.status): r.n_messages for r in report.collect()}
    assert got == {(0, "delivered"): 4, (1, "delivered"): 5, (None, "failed"): 2}


def test_rows_behind_the_watermark_are_reported(spark, run_dir):
    from postflow.plans.streams import late_arrivals

    feed_files(
        f"{run_dir}/feed",
        [
            [submission("p1", 600, created=600)],
            [submission("p2", 601, created=60), submission("p3", 602, created=570), submission("p4", 603, created=700)],
            [submission("p5", 604, created=610)],
        ],
    )
    late = late_arrivals(spark, f"{run_dir}/feed", f"{run_dir}/run", lateness_s=3600)
    got = sorted((r.batch_id, r.id) for r in late.collect())
    # Batch 1: watermark 09:00, so p2's 01:00-02:00 window is closed; p3's 09:00-10:00 is open.
    # Batch 2: watermark 10:40, so p5's 10:00-11:00 window is still open.
    assert got == [(1, "p2")]


def test_topic_dedupe_keeps_earliest_copy_across_batches(spark, run_dir):
    from postflow.plans.streams import first_seen_stream

    land(f"{run_dir}/in", "m0.parquet", [message(5, payload("a"), minutes=5), message(3, payload("a"), minutes=3),
                                          message(4, None, minutes=4)], ENVELOPE_ARROW, 1_700_000_000)
    land(f"{run_dir}/in", "m1.parquet", [message(1, payload("a"), minutes=1), message(6, payload("b"), minutes=6),
                                          message(7, None, minutes=7)], ENVELOPE_ARROW, 1_700_000_001)
    stream = read_topic(spark, "reddit", "file", f"{run_dir}/in", max_per_trigger=1)
    key = F.coalesce(F.sha2("value", 256), F.concat(F.lit("null:"), F.col("partition").cast("string"), F.lit(":"),
                                                     F.col("offset").cast("string")))
    q = first_seen_stream(stream.withColumn("_payload", key), ["topic", "_payload"], ["timestamp", "partition", "offset"],
                          ["value", "offset"], f"{run_dir}/out", f"{run_dir}/ck")
    run_until_caught_up(q)
    got = sorted((r.offset, r.value) for r in spark.read.parquet(f"{run_dir}/out").collect())
    # Offset 3 is the earliest copy of "a" in the first batch; the older copy landing later stays out.
    assert got == [(3, payload("a")), (4, None), (6, payload("b")), (7, None)]


def test_hourly_counts_take_late_rows_and_ignore_repolls(spark, run_dir):
    from postflow.plans.streams import hourly_counts

    feed_files(
        f"{run_dir}/feed",
        [
            [submission("p1", 601, created=600), submission("p2", 602, created=610)],
            [submission("p3", 603, created=300), submission("p1", 700, created=600, score=9)],
            [submission("p1", 60 * 24 * 3, created=600), submission("p4", 604, created=615)],
        ],
    )
    out = hourly_counts(spark, f"{run_dir}/feed", f"{run_dir}/run", files_per_batch=1)
    got = sorted((r.window_start.hour, r.n_posts) for r in out.collect())
    # p3 lands five hours behind the others and still counts; p1's re-polls never add to 10:00.
    assert got == [(5, 1), (10, 3)]
