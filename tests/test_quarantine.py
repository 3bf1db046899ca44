"""Strict payload classification for the quarantine of bad messages."""

from datetime import datetime

import pytest

from postflow.operators.messages import payload_problem, split_messages

# Payloads are made up for the test.
REASONS = [
    (None, "empty"),
    (b"", "empty"),
    (b"  \n\t", "empty"),
    (b'{"id":"a\xff"}', "invalid_utf8"),
    (b"not json", "not_object"),
    (b'{"id":"a","title":"x', "not_object"),
    (b'[{"id":"a"}]', "not_object"),
    (b"null", "not_object"),
    (b"{'id':'a'}", "not_object"),
    (b'{"id":"a"} {"id":"b"}', "not_object"),
    (b'{"score":NaN}', "not_object"),
    (b"{}", "no_fields"),
    (b'{"ID":"a","x":1}', "no_fields"),
    (b'{"id":7}', "bad_type"),
    (b'{"id":"a","score":"12"}', "bad_type"),
    (b'{"id":"a","score":1.5}', "bad_type"),
    (b'{"id":"a","score":2147483648}', "bad_type"),
    (b'{"id":"a","score":true}', "bad_type"),
    (b'{"id":"a","id":7}', "bad_type"),
    (b'{"id":7,"id":"a"}', None),
    (b'{"id":"a","author":null,"score":-3}', None),
    (b' {"id":"a"}\n', None),
]


@pytest.mark.parametrize("value,reason", REASONS)
def test_reason(value, reason):
    assert payload_problem(value) == reason


def test_split_routes_every_row_once(spark):
    rows = [("reddit", 0, i, v) for i, (v, _) in enumerate(REASONS)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    clean, bad = split_messages(df)
    got = {r.offset: r.reason for r in bad.collect()}
    assert {r.offset for r in clean.collect()} == {i for i, (_, why) in enumerate(REASONS) if why is None}
    assert got == {i: why for i, (_, why) in enumerate(REASONS) if why is not None}
