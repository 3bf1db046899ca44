"""Joins with summary tables that are small in practice but have no proven bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import shared_root

BROADCAST_ROWS = 100_000


def attach(rows: DataFrame, summary: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join `rows` with a checkpointed `summary`, broadcasting it only if it is small.

    The summary's rows are counted first. Beyond BROADCAST_ROWS the join is left to
    adaptive execution, which shuffles both sides and splits hot keys.
    """
    if summary.count() <= BROADCAST_ROWS:
        summary = F.broadcast(summary)
    return rows.join(summary, on, how)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the session's shared checkpoint folder, its lineage cut."""
    shared_root(df.sparkSession)
    return df.checkpoint()
