"""Whole-table checks, against plain Python, of jobs that have no reference SQL."""

import codecs
import json
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from postflow.plans import reports

WS = regex.compile("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def arrow(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def latest_posts(tables):
    best = {}
    for r in arrow(tables, "submissions"):
        if r["id"] not in best or r["fetched_at"] > best[r["id"]]["fetched_at"]:
            best[r["id"]] = r
    return best.values()


def norm(title):
    return unicodedata.normalize("NFKC", title).lower()


codecs.register_error("each-byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def test_decode_matches_python(spark, tables):
    got = {(r.topic, r.partition, r.offset): (r.text, r.n_bytes) for r in reports.decode_message_text(spark, tables).collect()}
    want = {
        (m["topic"], m["partition"], m["offset"]): (
            None if m["value"] is None else m["value"].decode("utf-8", "each-byte"),
            None if m["value"] is None else len(m["value"]),
        )
        for m in arrow(tables, "messages")
    }
    assert got == want


def _as_string(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _as_int(v):
    if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
        return v
    return None


def test_parse_of_well_formed_messages_matches_python(spark, tables):
    got = {(r.topic, r.partition, r.offset): r for r in reports.parse_messages(spark, tables).collect()}
    checked = 0
    for m in arrow(tables, "messages"):
        try:
            obj = json.loads(m["value"].decode("utf-8"))
        except (AttributeError, UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict) or not obj:
            continue
        row = got[(m["topic"], m["partition"], m["offset"])]
        for k in ("id", "title", "author", "subreddit"):
            want = None if obj.get(k) is None else _as_string(obj[k])
            assert row[k] == want, (k, m["value"][:80])
        for k in ("score", "num_comments"):
            assert row[k] == (None if obj.get(k) is None else _as_int(obj[k])), (k, m["value"][:80])
        checked += 1
    assert checked > 0.9 * len(got)


def test_top_title_terms_match_python(spark, tables):
    counts = defaultdict(Counter)
    for p in latest_posts(tables):
        sub = p["subreddit"] and p["subreddit"]["display_name"]
        if sub is None:
            continue
        for term in set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", norm(p["title"]))):
            counts[sub][term] += 1
    want = {}
    for sub, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (term, n) in enumerate(ranked, 1):
            want[(sub, i)] = (term, n)
    got = {(r.subreddit, r.rank): (r.term, r.n_posts) for r in reports.top_title_terms_per_subreddit(spark, tables).collect()}
    assert got == want


def test_repeated_titles_match_python(spark, tables):
    groups = defaultdict(set)
    subs = defaultdict(set)
    for p in latest_posts(tables):
        key = WS.sub(" ", norm(p["title"]).replace("\u200b", "")).strip(" ")
        groups[key].add(p["id"])
        if p["subreddit"] and p["subreddit"]["display_name"] is not None:
            subs[key].add(p["subreddit"]["display_name"])
    want = {k: (len(v), len(subs[k])) for k, v in groups.items() if len(v) >= 2}
    got = {r.title_key: (r.n_posts, r.n_subreddits) for r in reports.repeated_titles(spark, tables).collect()}
    assert got == want


def test_feed_delay_quantiles_have_the_right_rank(spark, tables):
    first = {}
    for r in arrow(tables, "submissions"):
        sub = r["subreddit"] and r["subreddit"]["display_name"]
        if sub is None:
            continue
        k = (sub, r["id"])
        if k not in first or r["fetched_at"] < first[k]["fetched_at"]:
            first[k] = r
    delays = defaultdict(list)
    for (sub, _), r in first.items():
        delays[sub].append((r["fetched_at"] - r["created_utc"]).total_seconds())
    got = {r.subreddit: r for r in reports.feed_delay_quantiles(spark, tables).collect()}
    assert set(got) == set(delays)
    for sub, values in delays.items():
        values.sort()
        n = len(values)
        assert got[sub].n_posts == n
        for q, v in ((0.5, got[sub].p50_seconds), (0.95, got[sub].p95_seconds)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (sub, q)
