"""Small helpers: flatten, clock stamping, batch metrics, preview, UTC day."""

import datetime as dt

from pyspark.sql import functions as F

from postflow.functions.codec import utc_day
from postflow.operators.messages import flatten, with_processing_time


def test_flatten_and_fixed_clock(spark):
    df = spark.createDataFrame([((1, "a"), 9)], "data struct<x:int,y:string>, other int")
    out = with_processing_time(flatten(df), at="2026-03-01 00:00:00")
    r = out.collect()[0]
    assert out.columns == ["x", "y", "processing_time"]
    assert (r.x, r.y) == (1, "a")


def test_utc_day_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1_772_330_400,)], "s long").select(utc_day(F.timestamp_seconds("s")).alias("d"))
        assert df.collect()[0].d == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
