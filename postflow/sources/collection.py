"""The document collection: append, replace or rewrite by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postflow.sources.files import read_parquet_or_empty


def collection_write_options(database: str, collection: str, **options) -> dict[str, str]:
    """Options of the MongoDB Spark connector for one collection."""
    return {"database": database, "collection": collection, **{k: str(v) for k, v in options.items()}}


def write_collection(
    docs: DataFrame,
    transport: str = "file",
    path: str | None = None,
    database: str | None = None,
    collection: str | None = None,
    mode: str = "append",
    **options,
) -> None:
    """Write documents: `append` adds them (no upsert, no deduplication);
    `overwrite` replaces the collection."""
    if transport == "mongodb":
        docs.write.format("mongodb").mode(mode).options(**collection_write_options(database, collection, **options)).save()
        return
    if transport != "file":
        raise ValueError(f"unknown transport {transport!r}")
    docs.write.mode(mode).parquet(path)


def write_batch_folder(docs: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch under `<path>/batch_id=<id>`, replacing an earlier
    write of the same batch, so a replayed batch never adds repeats."""
    docs.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_collection(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_parquet_or_empty(spark, path, schema)
