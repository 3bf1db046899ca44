"""A document collection in versions: a merge rewrites only the buckets of the ids it touches.

    <path>/data/<write>/bucket=<n>/   documents, never changed once written
    <path>/versions/<version>/        which data folder holds each bucket

Documents are dealt to buckets by their post id; those without id have a bucket that no merge
touches. A merge writes new folders for its buckets and then one new version that points to
them and, for all other buckets, to the folders of the version before. Readers see a version
whole or not at all, and a failed merge leaves the last version as it was. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.pick import first_per_key
from postflow.schemas import POST, POST_FIELDS
from postflow.sources.files import folder_names, path_exists

WITHOUT_ID = -1
# Where a document's message stands in the topic; null for documents from elsewhere.
STANDING = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
DOCUMENT = T.StructType([*POST.fields, T.StructField("processing_time", T.TimestampType()), T.StructField("standing", STANDING)])
_ENTRY = "bucket int, folder string, n_buckets int, writer string, batch_id long"


@dataclass
class Version:
    """Folders by bucket, and the last micro-batch that was merged."""

    number: int
    folders: dict[int, str]
    n_buckets: int
    writer: str | None = None
    batch_id: int | None = None


def latest_version(spark: SparkSession, path: str) -> Version:
    """The newest version that was written to its end."""
    for name in sorted(folder_names(spark, f"{path}/versions"), reverse=True):
        if path_exists(spark, f"{path}/versions/{name}/_SUCCESS"):
            entries = spark.read.schema(_ENTRY).parquet(f"{path}/versions/{name}").collect()  # one row per bucket
            head = entries[0]
            folders = {e["bucket"]: e["folder"] for e in entries if e["folder"] is not None}
            return Version(int(name.split("-")[0]), folders, head["n_buckets"], head["writer"], head["batch_id"])
    raise ValueError(f"no collection at {path}")


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    # The entry without a folder makes sure that an empty collection has a version, too.
    rows = [(b, f, version.n_buckets, version.writer, version.batch_id) for b, f in [(None, None), *version.folders.items()]]
    name = f"{version.number:012d}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame(rows, _ENTRY).coalesce(1).write.parquet(f"{path}/versions/{name}")


def _written(documents: DataFrame, path: str, n_buckets: int) -> dict[int, str]:
    """Write documents to a new data folder; returns the folder of each of their buckets."""
    spark, folder = documents.sparkSession, f"{path}/data/{uuid.uuid4().hex}"
    bucketed = documents.select(*DOCUMENT.names, _bucket(n_buckets).alias("bucket"))
    bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    found = [n.removeprefix("bucket=") for n in folder_names(spark, folder) if n.startswith("bucket=")]
    return {int(b): f"{folder}/bucket={b}" for b in found}


def _bucket(n_buckets: int) -> F.Column:
    return F.when(F.col("id").isNull(), WITHOUT_ID).otherwise(F.pmod(F.xxhash64("id"), F.lit(n_buckets))).cast("int")


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(DOCUMENT).parquet(*folders) if folders else spark.createDataFrame([], DOCUMENT)


def create_versioned(documents: DataFrame, path: str, n_buckets: int = 64) -> None:
    """Start a collection with `documents` (post fields and processing_time), repeats included.

    A bucket is the least that a merge rewrites, so choose `n_buckets` for buckets of about
    100 MB to 1 GB.
    """
    folders = _written(documents.withColumn("standing", F.lit(None).cast(STANDING)), path, n_buckets)
    _publish(documents.sparkSession, path, Version(0, folders, n_buckets))


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the newest version: post fields and processing_time."""
    return _read(spark, list(latest_version(spark, path).folders.values())).select(*POST_FIELDS, "processing_time")


def merge_posts(posts: DataFrame, path: str, writer: str, batch_id: int) -> None:
    """Merge one micro-batch into the collection: one document for each id in it.

    `posts` has the post fields, processing_time, timestamp, partition and offset. The message
    that stands last in the topic wins, whichever micro-batch brings it, and replaces all other
    documents of its id. Posts without id are left out. A micro-batch that `writer` has merged
    before changes nothing.
    """
    spark = posts.sparkSession
    now = latest_version(spark, path)
    if now.writer == writer and now.batch_id >= batch_id:
        return
    standing = F.struct(*STANDING.names).cast(STANDING)
    valid = posts.where(F.col("id").isNotNull()).withColumn("standing", standing).select(*DOCUMENT.names)
    newest = first_per_key(valid, ["id"], [F.col("standing").desc()]).persist()
    try:
        touched = [r[0] for r in newest.select(_bucket(now.n_buckets)).distinct().collect()]  # at most n_buckets
        old = _read(spark, [now.folders[b] for b in touched if b in now.folders])
        ours = newest.select("id", F.col("standing").alias("theirs"))
        kept = old.join(ours, "id", "left").where(F.col("theirs").isNull() | (F.col("standing") >= F.col("theirs")))
        known = old.where(F.col("standing").isNotNull()).select("id", F.col("standing").alias("theirs"))
        fresh = newest.join(known, "id", "left").where(F.col("theirs").isNull() | (F.col("standing") > F.col("theirs")))
        folders = _written(kept.select(*DOCUMENT.names).unionByName(fresh.select(*DOCUMENT.names)), path, now.n_buckets) if touched else {}
    finally:
        newest.unpersist()
    _publish(spark, path, Version(now.number + 1, {**now.folders, **folders}, now.n_buckets, writer, batch_id))
