"""File-system helpers that go through Hadoop, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_files(spark: SparkSession, fmt: str, path: str, schema: StructType, **options) -> DataFrame:
    """A file-source stream over a folder, or over one file (its folder, filtered to it)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.load(path)


def read_files(spark: SparkSession, fmt: str, path: str, schema: StructType, **options) -> DataFrame:
    reader: DataFrameReader = spark.read.format(fmt).schema(schema)
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.load(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Read a Parquet folder with a fixed schema; an absent folder reads as no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_files(spark, "parquet", path, schema, **options)
