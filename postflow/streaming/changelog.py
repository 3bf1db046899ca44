"""Changelog sinks for aggregates that streams keep updating.

In update mode a micro-batch emits only the groups it changed. Each batch's
updates are stored under their batch id (a replayed batch replaces its own
folder), and the current table is, per group, the row of the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.sources.collection import write_batch_folder
from postflow.sources.files import read_parquet_or_empty


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, path, batch_id)

    return write


def current_table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per group, the values of its newest update."""
    logged = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = read_parquet_or_empty(spark, path, logged)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
