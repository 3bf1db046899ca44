"""Message codecs: permissive parse cases, UTF-8 decoding and the encode/parse round trip."""

import codecs
import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions.codec import encode_json, parse_post, payload_bytes, to_bytes, to_text
from postflow.schemas import POST_FIELDS, WIRE_FIELDS

INDENTED = (
    '{\n    "id": "p1",\n    "title": "Caf\\u00e9 hours extended",\n    "author": "u46",\n'
    '    "score": 2,\n    "num_comments": 89,\n    "subreddit": "politics"\n}'
).encode()

NONE = dict.fromkeys(POST_FIELDS)

# Payloads are made up for the test; each gives exactly one parsed row.
CASES = [
    (INDENTED, {"id": "p1", "title": "Café hours extended", "author": "u46", "subreddit": "politics", "score": 2, "num_comments": 89}),
    (b'{"id":"a"}', {"id": "a"}),
    (b'{"id":"a","x":1}', {"id": "a"}),
    (b'{"id":"a","score":"12","num_comments":3}', {"id": "a", "num_comments": 3}),
    (b'{"id":"a","score":1.5,"num_comments":3}', {"id": "a", "num_comments": 3}),
    (b'{"id":"a","score":2147483648,"num_comments":3}', {"id": "a", "num_comments": 3}),
    (b'{"id":7,"title":{"a":1}}', {"id": "7", "title": '{"a":1}'}),
    (b'{"ID":"a"}', {}),
    (b'{"id":"a","id":"b"}', {"id": "b"}),
    (b'{"id":"a","score":5,"score":"x"}', {"id": "a"}),
    (b'{"id":"a","score":"x","score":5}', {"id": "a", "score": 5}),
    (b"{'id':'a'}", {"id": "a"}),
    (b'{"id":"a"} {"id":"b"}', {"id": "a"}),
    (b'{"id":"a\xff"}', {"id": "a\ufffd"}),
    (b"not json", {}),
    (b'{"id":"a","title":"x', {}),
    (b'[{"id":"a"}]', {}),
    (b"null", {}),
    (b"{}", {}),
    (b"", {}),
    (b"   ", {}),
    (None, {}),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value binary")
    parsed = df.select("i", parse_post(to_text("value")).alias("p")).select("i", "p.*")
    got = {r["i"]: r.asDict() for r in parsed.collect()}
    assert len(got) == len(CASES)
    for i, (_, want) in enumerate(CASES):
        row = {k: v for k, v in got[i].items() if k != "i"}
        assert row == {**NONE, **want}, (i, CASES[i][0])


def test_decode_keeps_text_and_counts_bytes(spark):
    rows = [(b"a\xffb",), (b"line\n\ttab \xc3\xa9",), (b"",), (None,)]
    df = spark.createDataFrame(rows, "value binary")
    out = df.select(to_text("value").alias("t"), payload_bytes("value").alias("n")).collect()
    assert [r.t for r in out] == ["a\ufffdb", "line\n\ttab é", "", None]
    assert [r.n for r in out] == [3, 12, 0, None]


def _decoded(value: bytes) -> str:
    """Python's reading, with one replacement for every byte outside a sequence."""
    return value.decode("utf-8", "each-byte")


codecs.register_error("each-byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def test_every_stray_byte_is_replaced_on_its_own(spark):
    pieces = [b"a", "é".encode(), "€".encode(), "😀".encode(), b"\xe2\x82", b"\xf0\x9f\x98", b"\x80", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf5", b"\n"]
    values = [b"".join(p) for n in (1, 2, 3) for p in itertools.product(pieces, repeat=n)] + [b"\xe2\x82" * 50_000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    got = {r.i: r.t for r in df.select("i", to_text("value").alias("t")).collect()}
    assert got == {i: _decoded(v) for i, v in enumerate(values)}


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, text, ints, ints, text), min_size=1, max_size=8))
def test_encode_then_parse_gives_the_post_back(spark, posts):
    df = spark.createDataFrame(posts, "id string, title string, author string, score int, num_comments int, subreddit string")
    encoded = df.select(*WIRE_FIELDS, to_bytes(encode_json(*WIRE_FIELDS)).alias("value"))
    back = encoded.select(*[F.col(c).alias("o_" + c) for c in WIRE_FIELDS], parse_post(to_text("value")).alias("p"), "value")
    for r in back.collect():
        assert r.p is not None
        for c in WIRE_FIELDS:
            assert r["o_" + c] == r.p[c]
        assert list(json.loads(r.value.decode("utf-8")).keys()) == WIRE_FIELDS


def test_pretty_messages_parse_to_the_same_post(spark):
    df = spark.createDataFrame([("p1", 'say "hi"\n', None, -3, 0, "Café")], "id string, title string, author string, score int, num_comments int, subreddit string")
    out = df.select(
        to_bytes(encode_json(*WIRE_FIELDS, pretty=True)).alias("pretty"), to_bytes(encode_json(*WIRE_FIELDS)).alias("compact")
    ).first()
    assert b"\n" in out.pretty and json.loads(out.pretty.decode()) == json.loads(out.compact.decode())
    parsed = df.select(to_bytes(encode_json(*WIRE_FIELDS, pretty=True)).alias("v")).select(parse_post(to_text("v")).alias("p")).first().p
    assert (parsed.id, parsed.title, parsed.author, parsed.score, parsed.subreddit) == ("p1", 'say "hi"\n', None, -3, "Café")
