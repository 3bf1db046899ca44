"""One row per key, chosen by an order: the shared building block of the
snapshot, compaction and dedupe operators.

A row_number() = 1 filter over (keys, order) is planned by Spark as a
partial group limit in every map task, then the shuffle, then the final
limit, so a key repeated millions of times sends one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in `order` (columns unchanged)."""
    ranked = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(ranked)).where(F.col("_pick") == 1).drop("_pick")
