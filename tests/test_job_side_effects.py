"""What the jobs leave behind besides their result: folders, printed rows, error messages."""

import logging
from datetime import date, datetime

from postflow.operators import collection as coll
from postflow.operators.delivery import delivery_report
from postflow.operators.feed import validate_feed_rows
from postflow.schemas import SUBMISSION

MESSAGE = "topic string, partition int, offset bigint, value binary"


def test_exported_folders_tell_an_empty_community_from_none(spark, tmp_path):
    rows = [("1", "", date(2024, 5, 1)), ("2", None, date(2024, 5, 1)), ("3", "Café/x", None)]
    docs = spark.createDataFrame(rows, "_id string, subreddit string, day date")
    coll.write_by_subreddit_and_day(docs, str(tmp_path / "export"))
    back = spark.read.schema(docs.schema).parquet(str(tmp_path / "export")).select(*docs.columns)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_messages_without_id_are_set_aside(spark):
    # Payloads are made up for the test.
    rows = [("reddit", 0, 0, b'{"id":"a"}'), ("reddit", 0, 1, b"junk"), ("reddit", 0, 2, None), ("other", 0, 3, b"junk")]
    aside = coll.messages_without_id(spark.createDataFrame(rows, MESSAGE))
    assert {r.offset for r in aside.collect()} == {1, 2}


def test_an_id_of_white_space_only_is_rejected(spark):
    at = datetime(2024, 5, 1)
    full = {f.name: None for f in SUBMISSION.fields} | {"subreddit": {"display_name": "a"}, "fetched_at": at}
    feed = spark.createDataFrame([full | {"id": i} for i in ("\u00a0", " \u2003\n", "x\u00a0")], SUBMISSION)
    valid, rejected = validate_feed_rows(feed)
    assert [r.id for r in valid.collect()] == ["x\u00a0"]
    assert {r.reason for r in rejected.collect()} == {"no_id"}


def test_delivery_counts_copies_of_each_payload(spark):
    sent = spark.createDataFrame([("t", b"a")] * 3 + [("t", b"b"), ("u", b"a"), ("t", None)], "topic string, value binary")
    landed = [("t", 0, 1, b"a"), ("t", 1, 1, b"a"), ("t", 1, 2, b"b"), ("t", 1, 3, b"b"), ("t", 0, 2, b"c"), ("t", 0, 3, None)]
    report = delivery_report(sent, spark.createDataFrame(landed, MESSAGE))
    assert {(r.topic, r.partition, r.status, r.n_messages) for r in report.collect()} == {
        ("t", 0, "delivered", 1), ("t", 1, "delivered", 3), ("t", None, "failed", 1), ("u", None, "failed", 1)
    }
