"""Session helpers: reading the named tables and finding a shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from postflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table `name` stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema (no inference)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    This is `spark.checkpoint.dir` as the session names it. Only a local session
    without one gets a fresh temporary folder, so a laptop run works out of the
    box; a cluster session without the setting is an error, because a folder on
    one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-"))
        else:
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of `job`."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a table in a new folder under the shared root, and read from there.

    Unlike a checkpoint this also cuts what the optimizer knows about the rows, which grows
    with every round of a loop, and tells it how large the table is. The folder stays.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
