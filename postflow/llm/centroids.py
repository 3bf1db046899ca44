"""Cluster integer vectors around centroids, with distances read from lookup tables.

Vectors become small integers, so a dimension has few different values. For each dimension,
the squared difference of every occurring value to every centroid is worked out once, and the
distances of all vectors are sums of table rows. All arithmetic is exact, so the result does
not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.small import checkpointed

DIMENSIONS = 64
SCALE = 64
LARGEST = 1 << 26  # keeps the squared distance of any two vectors below 2**62
LONGEST = (1 << 63) - 1
SLICE = 4096  # vectors at once, which bounds the tables


def whole_numbers(vectors: pa.Array, dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and their components as floor(SCALE * x).

    Vectors that are null, of another length, or have a null, NaN or infinite component are
    left out. Components beyond LARGEST count as LARGEST.
    """
    fits = np.flatnonzero(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == dimensions)
    values = vectors.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False)
    values = np.asarray(values, np.float64).reshape(len(fits), dimensions)
    finite = np.isfinite(values).all(1)
    return fits[finite], np.clip(np.floor(SCALE * values[finite]), -LARGEST, LARGEST).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller of equals, and its squared distance."""
    distance = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        values, place = np.unique(vectors[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[:, dimension]) ** 2
        distance += table[place]
    return distance.argmin(1), distance.min(1)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances, slice by slice."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE)
            rows, vectors = whole_numbers(part.column(1), centroids.shape[1])
            yield part.column(0).take(pa.array(rows)), vectors, *nearest(vectors, centroids)


def first_centroids(rows: DataFrame, clusters: int, seed: int, dimensions: int) -> np.ndarray:
    """The usable vectors with the smallest SHA-256 of `seed:id`, in its order."""
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.filter(usable).orderBy(order, "vector").limit(clusters).select("vector").toArrow()
    return whole_numbers(chosen.column("vector").combine_chunks(), dimensions)[1]


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of the mean of its vectors; those without vectors stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros_like(centroids)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                total[number] += vectors[cluster == number].sum(0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(centroids)), pa.int32()), "n": count, "total": list(total)})

    sums = rows.mapInArrow(run, "cluster int, n long, total array<long>").groupBy("cluster")
    each = [F.sum(F.get("total", F.lit(i)).cast("decimal(20,0)")).alias(f"d{i}") for i in range(centroids.shape[1])]
    result = centroids.copy()
    for row in sums.agg(F.sum("n").alias("n"), *each).collect():  # one row per centroid
        if row["n"]:
            result[row["cluster"]] = [int(row[f"d{i}"]) // row["n"] for i in range(centroids.shape[1])]
    return result


def cluster(
    embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding", clusters: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable vector.

    Vectors are usable if they have `dimensions` finite components; others are left out. The
    squared `distance` is that to the centroid after `rounds` moves; the inertias sum it over
    the cluster and over all vectors, up to LONGEST. The hash is that of the centroid's components, joined by
    commas. With fewer vectors than `clusters` each starts a cluster. Repeated rows are separate
    vectors, and rows without id are clustered too. An empty table gives an empty result.
    """
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    centroids = first_centroids(rows, clusters, seed, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(centroids):
            for ids, _, number, distance in _assigned(batches, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = checkpointed(rows.mapInArrow(run, f"id {id_type}, cluster int, distance long"))
    inertia = {r["cluster"]: int(r["sum"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum")).collect()}
    summary = pa.Table.from_pydict(
        {
            "number": pa.array(list(inertia), pa.int32()),
            "cluster_inertia": pa.array([min(i, LONGEST) for i in inertia.values()], pa.int64()),
            "inertia": pa.array([min(sum(inertia.values()), LONGEST)] * len(inertia), pa.int64()),
            "centroid_sha256": pa.array([hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest() for c in inertia], pa.string()),
        }
    )
    summary = embeddings.sparkSession.createDataFrame(summary)  # one row per cluster
    return found.join(F.broadcast(summary), F.col("cluster") == F.col("number")).drop("number").withColumnRenamed("id", id_column)
