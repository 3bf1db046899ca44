"""Merging a message stream into a collection: any cut into micro-batches gives the same documents."""

import json
import shutil

import pytest
from pyspark.sql.types import StructType

from postflow.operators.collection import normalize_timestamps, upsert_posts
from postflow.session import read_table
from postflow.sources import versions
from tests.helpers import  message, t

FIELDS = ["id", "title", "author", "subreddit", "score", "num_comments"]


def _payload(pid, score):
    return json.dumps({"id": pid, "title": f"title {score}", "author": None, "score": score, "num_comments": 0, "subreddit": "A"}).encode()


# Made-up messages: repeats, ties in time, an id in two spellings, one without id and one that is no JSON.
MESSAGES = [
    message(0, _payload("a", 1), minutes=5),
    message(1, _payload("b", 2), minutes=1),
    message(2, _payload("a", 3), minutes=9),
    message(3, _payload("a", 4), minutes=2),
    message(4, _payload("A", 5), minutes=3),
    message(5, b'{"title": "nobody"}', minutes=4),
    message(6, b"broken {", minutes=4),
    message(1, _payload("b", 6), minutes=1, partition=1),
    message(7, _payload("b", 7), minutes=1),
    message(8, _payload("c", 8), minutes=1),
]
# Documents of earlier runs: a repeated one that the topic replaces, and repeats that stay.
STORED = [("a", 100), ("a", 100), ("old", 101), ("old", 101), (None, 102), (None, 102)]
EXPECTED = sorted([("a", 3), ("A", 5), ("b", 6), ("c", 8), ("old", 101), ("old", 101), (None, 102), (None, 102)], key=repr)


def _collection(spark, path):
    values = {"title": "kept", "subreddit": "A", "num_comments": 0, "processing_time": t(0)}
    schema = StructType(versions.DOCUMENT.fields[:-1])
    rows = [tuple({**values, "id": i, "score": n}.get(f) for f in schema.names) for i, n in STORED]
    versions.create_versioned(spark.createDataFrame(rows, schema), path, n_buckets=3)


def _documents(spark, folder):
    return sorted(((r.id, r.score) for r in versions.read_versioned(spark, f"{folder}/collection").collect()), key=repr)


def test_unfinished_merge_leaves_the_last_version(spark, tmp_path):
    path = f"{tmp_path}/collection"
    _collection(spark, path)
    before = _documents(spark, tmp_path)
    (tmp_path / "collection/versions/000000000001-cut-off").mkdir()
    assert _documents(spark, tmp_path) == before
