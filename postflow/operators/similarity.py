"""Near-duplicate titles and repost clusters.

Near duplicates are found exactly. Similar term sets share most of their terms,
so they meet by whole subsets of terms, rarest first, and not by single terms,
which more and more titles share as the feed grows. Identical term sets are
collapsed to one representative first, so copies of one title never meet in the
join, and the exact Jaccard of every pair that meets is computed from its terms.

Repost clusters are connected components of a graph whose edges are stars
(each post to its group's representative) plus verified near-duplicate links.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.components import connected_components
from postflow.operators.titles import with_title_forms
from postflow.session import shared_root, written

MIN_TERMS = 5
THRESHOLD = 0.8
# Subsets by which a set meets those of one other size, at most, unless single terms need more.
MOST_SUBSETS = 21
RARE = 10_000


def term_sets(posts: DataFrame, min_terms: int = MIN_TERMS) -> DataFrame:
    """(id, title_key, set_key, terms) for posts; set_key identifies the sorted term set."""
    forms = with_title_forms(posts.select("id", "title"))
    return forms.select(
        "id",
        "title_key",
        F.when(F.size("terms") >= min_terms, F.unhex(F.sha2(F.concat_ws("\u0001", F.array_sort("terms")), 256))).alias(
            "set_key"
        ),
        F.array_sort("terms").alias("terms"),
    )


def shared_terms(n: int, other: int, threshold: float) -> int:
    """How many terms two sets of these sizes must share to reach the threshold."""
    # The small number guards against a whole number that floating point puts just above itself.
    return math.ceil(threshold * (n + other) / (1 + threshold) - 1e-9)


def subset_codes(terms: np.ndarray, other: int, threshold: float) -> np.ndarray:
    """Codes by which sets of equal size meet the similar sets of size `other`, one row per set.

    `terms` has one row of hashed terms per set, rarest first. Two sets that share s terms also
    share a subset of k terms among the first n - s + k of each. A code stands for one such subset
    and both sizes. k is as large as `MOST_SUBSETS` allows, up to s itself.
    """
    n = terms.shape[1]
    small, large = min(n, other), max(n, other)
    shared = shared_terms(n, other, threshold)
    if shared > small or shared == large:  # never similar, or only if equal
        return np.empty((len(terms), 0), np.uint64)
    k = max((k for k in range(1, shared + 1) if math.comb(large - shared + k, k) <= MOST_SUBSETS), default=1)
    subsets = np.array(list(itertools.combinations(range(n - shared + k), k)))
    codes = np.zeros((len(terms), len(subsets)), np.uint64)
    for column in subsets.T:
        codes += terms[:, column]
    return codes * np.uint64(2 * (small * 1_000_003 + large) + 1)


def _coded(sets: DataFrame, common: tuple[np.ndarray, np.ndarray], threshold: float, as_smaller: bool) -> DataFrame:
    """(code, set_key, n) of each set, to meet sets of its own size and larger ones, or smaller ones."""
    known, counts = common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = batch.column("hashed")
            sizes = pc.list_value_length(hashed).to_numpy(zero_copy_only=False)
            terms = hashed.flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
            often = np.where(known[at] == terms, counts[at], 0) if len(known) else np.zeros(len(terms), np.int64)
            terms = terms[np.lexsort((terms, often, np.repeat(np.arange(len(sizes)), sizes)))].view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            rows, codes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for n in np.unique(sizes[sizes > 0]).tolist():
                same = np.flatnonzero(sizes == n)
                table = terms[starts[same][:, None] + np.arange(n)]
                others = range(n, int(n / threshold + 1e-9) + 1) if as_smaller else range(math.ceil(threshold * n - 1e-9), n + 1)
                for other in others:
                    found = subset_codes(table, other, threshold)
                    rows.append(np.repeat(same, found.shape[1]))
                    codes.append(found.ravel())
            row = np.concatenate(rows)
            columns = [pa.array(np.concatenate(codes).view(np.int64)), batch.column("set_key").take(pa.array(row)), pa.array(sizes[row].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["code", "set_key", "n"])

    hashed = sets.select("set_key", F.transform("terms", lambda term: F.xxhash64(term)).alias("hashed"))
    return hashed.mapInArrow(run, T.StructType([T.StructField("code", T.LongType()), sets.schema["set_key"], T.StructField("n", T.IntegerType())]))


def common_terms(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, and counts of the terms found in at least one of `RARE` sets.

    However many sets there are, these are at most `RARE` times as many as a set has terms.
    """
    least = sets.count() / RARE
    uses = sets.select(F.explode("terms").alias("term")).groupBy(F.xxhash64("term").alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    rows = uses.where(F.col("n") >= least).orderBy("hash").toArrow()
    return rows["hash"].to_numpy(), rows["n"].to_numpy()


def meeting_sets(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (key_a < key_b) of term sets to compare: all similar ones, and few others."""
    common = common_terms(sets)
    a = _coded(sets, common, threshold, True).select("code", F.col("set_key").alias("a"), F.col("n").alias("n_a"))
    b = _coded(sets, common, threshold, False).select("code", F.col("set_key").alias("b"), F.col("n").alias("n_b"))
    met = a.join(b, "code").where((F.col("n_a") < F.col("n_b")) | (F.col("a") < F.col("b")))
    return met.select(F.least("a", "b").alias("key_a"), F.greatest("a", "b").alias("key_b")).distinct()


def similar_sets(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (key_a < key_b) of distinct term sets with Jaccard >= threshold.

    `sets` has one row per distinct set: set_key and its sorted distinct terms.
    """
    sets = written(sets.select("set_key", "terms"), "term-sets")
    of = lambda side: sets.select(F.col("set_key").alias(f"key_{side}"), F.col("terms").alias(f"terms_{side}"))
    inter = F.size(F.array_intersect("terms_a", "terms_b"))
    scored = meeting_sets(sets, threshold).join(of("a"), "key_a").join(of("b"), "key_b").select(
        "key_a", "key_b", (inter / (F.size("terms_a") + F.size("terms_b") - inter)).alias("jaccard")
    )
    return scored.where(F.col("jaccard") >= threshold)


def near_duplicate_pairs(posts: DataFrame, threshold: float = THRESHOLD, min_terms: int = MIN_TERMS) -> DataFrame:
    """All pairs of posts (id_a < id_b) whose title term sets have Jaccard >= threshold."""
    # Used four times below: materialized once in the shared checkpoint folder.
    shared_root(posts.sparkSession)
    members = term_sets(posts, min_terms).where(F.col("set_key").isNotNull()).checkpoint()
    sets = members.groupBy("set_key").agg(F.first("terms").alias("terms"))
    pairs = similar_sets(sets, threshold)
    ma = members.select(F.col("set_key").alias("key_a"), F.col("id").alias("x"))
    mb = members.select(F.col("set_key").alias("key_b"), F.col("id").alias("y"))
    across = pairs.join(ma, "key_a").join(mb, "key_b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"
    )
    within = (
        members.select("set_key", F.col("id").alias("id_a"))
        .join(members.select("set_key", F.col("id").alias("id_b")), "set_key")
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)


def repost_clusters(posts: DataFrame, threshold: float = THRESHOLD, min_terms: int = MIN_TERMS) -> DataFrame:
    """Posts in clusters of at least two, linked by equal title_key or near-identical terms."""
    members = term_sets(posts, min_terms).persist(StorageLevel.MEMORY_AND_DISK)
    key_rep = members.groupBy("title_key").agg(F.min("id").alias("rep"))
    key_edges = members.join(key_rep, "title_key").select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    with_set = members.where(F.col("set_key").isNotNull())
    set_rep = with_set.groupBy("set_key").agg(F.min("id").alias("rep"), F.first("terms").alias("terms"))
    set_edges = with_set.join(set_rep.select("set_key", "rep"), "set_key").select(
        F.col("id").alias("src"), F.col("rep").alias("dst")
    )
    pairs = similar_sets(set_rep.select("set_key", "terms"), threshold)
    ra = set_rep.select(F.col("set_key").alias("key_a"), F.col("rep").alias("src"))
    rb = set_rep.select(F.col("set_key").alias("key_b"), F.col("rep").alias("dst"))
    near_edges = pairs.join(ra, "key_a").join(rb, "key_b").select("src", "dst")
    edges = key_edges.unionByName(set_edges).unionByName(near_edges).where(F.col("src") != F.col("dst"))
    try:
        labels = connected_components(edges)
    finally:
        members.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
