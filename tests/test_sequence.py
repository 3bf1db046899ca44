"""Block-wise ordered scans against a plain per-key scan in Python."""

import random

from pyspark.sql import functions as F

from postflow.operators.sequence import carry_forward, previous_in_order
from postflow.operators.timeline import author_posting_sessions


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    # One hot key holding most rows, plus small keys; orders spread over many blocks.
    return [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(6)}", i * 7 + rnd.randrange(5), rnd.choice([None, rnd.randrange(100)]))
            for i in range(n)]


def test_previous_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = {(r.k, r.o): (r.prev_o, r.prev_v) for r in previous_in_order(df, ["k"], "o", ["v"], block_width=50).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        prev = (None, None)
        for r in seq:
            want[(k, r[1])] = prev
            prev = (r[1], r[2])
    assert got == want


def test_carry_forward_matches_brute_force(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = {(r.k, r.o): r.c for r in carry_forward(df, ["k"], "o", "v", "c", block_width=40).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        last = None
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            last = r[2] if r[2] is not None else last
            want[(k, r[1])] = last
    assert got == want


def test_sessions_split_on_gaps_longer_than_thirty_minutes(spark):
    minutes = [0, 10, 40, 71, 71, 200, 230, 261]
    rows = [(f"p{i}", "bot", m) for i, m in enumerate(minutes)] + [("q", None, 5), ("r", "solo", 0)]
    df = spark.createDataFrame(rows, "id string, author string, m int").withColumn(
        "created_utc", F.timestamp_seconds(F.lit(1_772_323_200) + F.col("m") * 60)
    )
    out = author_posting_sessions(df).withColumn("start_m", (F.unix_seconds("session_start") - 1_772_323_200) / 60)
    got = sorted((r.author, int(r.start_m), r.n_posts) for r in out.collect())
    # Gaps of 10, 30 (stays), 31, 0, 129, 30 (stays) and 31 minutes.
    assert got == [("bot", 0, 3), ("bot", 71, 2), ("bot", 200, 2), ("bot", 261, 1), ("solo", 0, 1)]
