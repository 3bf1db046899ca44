"""Whole-table checks of the ingest, publish and model jobs against independent results."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from postflow.plans import  reports
from postflow.schemas import POST_FIELDS, WIRE_FIELDS


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def six(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.select(*POST_FIELDS).collect())


def parsed(spark, tables, topic):
    return reports.parse_messages(spark, tables).where(F.col("topic") == topic)


def _earliest_rows(tables, names):
    con = duckdb.connect()
    lowered = ", ".join(f"lower('{n}')" for n in names)
    return {
        r[0]: r[1:]
        for r in con.execute(
            f"""WITH s AS MATERIALIZED (
                    SELECT id, title, author.name AS author, score, num_comments,
                           subreddit.display_name AS community, fetched_at
                    FROM read_parquet('{tables}/submissions.parquet'))
                SELECT id, title, author, score, num_comments, community FROM s
                WHERE lower(community) IN ({lowered})
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1"""
        ).fetchall()
    }


def test_encoded_messages_round_trip_over_the_feed(spark, tables):
    enc = {(r.id, r.fetched_at): r.value for r in reports.encode_post_messages(spark, tables).collect()}
    proj = reports.project_posts(spark, tables).collect()
    assert len(enc) <= len(proj)
    for r in proj:
        decoded = json.loads(enc[(r.id, r.fetched_at)].decode("utf-8"))
        assert list(decoded) == WIRE_FIELDS
        assert [decoded[c] for c in WIRE_FIELDS] == [r[c] for c in WIRE_FIELDS]


def test_every_post_gets_one_topic(spark, tables):
    topics = reports.title_topic_clusters(spark, tables)
    posts = reports.latest_snapshot_per_post(spark, tables)
    assert topics.count() == posts.count() == topics.select("id").distinct().count()
    placed = topics.where(F.col("topic").isNotNull())
    bad = placed.where((F.col("topic") < 0) | (F.col("topic") >= 8) | (F.col("topic_weight") <= 0) | (F.size("topic_terms") == 0))
    assert bad.count() == 0
    assert placed.count() >= 0.9 * topics.count()
    assert topics.where(F.col("topic").isNull() & F.col("topic_weight").isNotNull()).count() == 0
