"""Near-duplicate documents by MinHash with tensored banding, and exact verification.

A document is the set of its distinct 5-word shingles. Each of COLLECTIONS small collections
holds HASHES minhashes. Every pair of collections forms a table, and the two collections'
values together are the document's key in it: 12 collections of 2 minhashes give 66 tables of
4 minhashes each, for the cost of 24 minhashes. Documents of 0.75 similarity miss every table
once in about 1,300 times.

Documents with equal sets are one representative throughout. Each member of a table entry is
compared with one pivot, the member found in the largest entries, which settles most entries
at a comparison each. The members of the others meet over their shingles: two similar sets have
one of the rarest shingles of either in common, so only such pairs are compared. Before their
sets are read, short digests of both sets tell apart the pairs that have only a passage in common.
Members of the same component need no comparison, and no entry is cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.small import attach, checkpointed
from postflow.llm.textbytes import LOWER, SMALL_SLICE, Texts, mixed, slices, span_hashes
from postflow.operators.components import connected_components
from postflow.session import written

SHINGLE = 5
COLLECTIONS, HASHES = 12, 2
SIMILAR_PERCENT = 75
DIGEST_WORDS = 8  # of 64 bits
_KEYS = np.random.default_rng(5).integers(1, 1 << 63, (COLLECTIONS, HASHES), dtype=np.uint64)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and their text numbers, in text order.

    A text with fewer words than a shingle has its whole word sequence as the only one; a
    text without words has none.
    """
    data = LOWER[texts.data]
    starts, ends, owner = texts.words()
    words = span_hashes(data, starts, ends)
    place = np.arange(len(words)) - np.searchsorted(owner, owner)
    counts = np.bincount(owner, minlength=len(texts))
    whole = counts[owner] < SHINGLE
    first = np.where(whole, place == 0, place <= counts[owner] - SHINGLE)
    at = np.flatnonzero(first)
    found = mixed(words[at] + np.uint64(1))
    for step in range(1, SHINGLE):
        inside = at + step < len(words)
        inside[inside] = owner[at[inside] + step] == owner[at[inside]]
        following = np.zeros(len(at), np.uint64)
        following[inside] = words[at[inside] + step]
        found = np.where(inside, mixed(found * np.uint64(3) + following), found)
    order = np.lexsort((found, owner[at]))
    found, of = found[order], owner[at][order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], of[new]


def _per_text(of: np.ndarray, size: int) -> np.ndarray:
    """First place of each text that has shingles, for reduceat."""
    return np.searchsorted(of, np.flatnonzero(np.bincount(of, minlength=size)))


def signatures(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles, set_key (equal sets share it) and collections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SMALL_SLICE):
            found, of = shingles(Texts.column(part.column("text")))
            n = np.bincount(of, minlength=len(part)).astype(np.int64)
            full, begin = n > 0, _per_text(of, len(part))
            sums = np.zeros((len(part), 2), np.uint64)
            collections = np.zeros((len(part), COLLECTIONS), np.uint64)
            if len(found):
                for i in range(2):
                    sums[full, i] = np.add.reduceat(mixed(found + np.uint64(i)), begin)
                for c in range(COLLECTIONS):
                    value = np.full(len(begin), c, np.uint64)
                    for key in _KEYS[c]:
                        value = mixed(value + np.minimum.reduceat(mixed(found ^ key), begin))
                    collections[full, c] = value
            values = pa.array(collections.view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, COLLECTIONS), pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array([s.tobytes() for s in sums], pa.binary()), lists],
                ["doc_id", "n_shingles", "set_key", "collections"],
            )

    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, n_shingles long, set_key binary, collections array<long>")


def digests(found: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """DIGEST_WORDS numbers for each text, in which every shingle has flipped one bit.

    Digests of two sets differ in no more bits than there are shingles in only one of the sets.
    """
    place = mixed(found)
    word, bit = place % np.uint64(DIGEST_WORDS), np.uint64(1) << (place >> np.uint64(58))
    digest = np.zeros((size, DIGEST_WORDS), np.uint64)
    if len(found):
        texts, begin = np.unique(of), _per_text(of, size)
        for w in range(DIGEST_WORDS):
            digest[texts, w] = np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), begin)
    return digest


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Return doc_id, shingles (the whole set of each document as an array of hashes) and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SMALL_SLICE):
            found, of = shingles(Texts.column(part.column("text")))
            offsets = np.searchsorted(of, np.arange(len(part) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.view(np.int64)))
            bits = pa.array(digests(found, of, len(part)).view(np.int64).ravel())
            each = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bits) + 1, DIGEST_WORDS), pa.int32()), bits)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, each], ["doc_id", "shingles", "digest"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, shingles array<long>, digest array<long>")


def table_entries(representatives: DataFrame) -> DataFrame:
    """(entry, rep) of every table entry that at least two representatives share."""
    pairs = [(i, j) for i in range(COLLECTIONS) for j in range(i + 1, COLLECTIONS)]
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("collections")[i], F.col("collections")[j]) for n, (i, j) in enumerate(pairs)])
    entries = representatives.select("rep", F.explode(keys).alias("entry"))
    shared = F.count("*").over(Window.partitionBy("entry"))
    return entries.withColumn("members", shared).filter("members > 1")


def verified(pairs: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Those (src, dst) whose whole shingle sets are similar enough."""
    near = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("dst_set"))
    own = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("src_set"))
    both = pairs.join(near, "dst").join(own, "src")
    common = F.size(F.array_intersect("src_set", "dst_set"))
    union = F.size("src_set") + F.size("dst_set") - common
    return both.filter(100 * common >= percent * union).select("src", "dst")


def rare_shingles(members: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(rep, label, size, digest, shared, few, many): the shingles over which members of two components meet.

    `members` has rep, label, shingles and digest. All sets are sorted alike: first the shingles of a
    single component, then the others, rare ones ahead. Of two similar sets, one of the first
    `few` of the smaller set is among the first `many` of the larger one. Shingles of a single
    component lead to no other, so they are left out.
    """
    held = members.select("rep", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = held.groupBy("shingle").agg(F.count("*").alias("n"), F.min("label").alias("a"), F.max("label").alias("b")).filter("a != b")
    shared = held.join(spread.select("shingle", "n"), "shingle").groupBy("rep", "label", "size")
    ordered = shared.agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    # Sets of n and m elements need (n + m) * percent / (100 + percent) in common, and percent of the larger.
    first = lambda common: F.slice("shared", 1, F.greatest(F.col("size") - F.ceil(common).cast("int") + 1 - own, F.lit(0)))["shingle"]
    few, many = first(F.col("size") * 2 * percent / (100 + percent)), first(F.col("size") * percent / 100)
    met = ordered.select("rep", "label", "size", F.size("shared").alias("shared"), few.alias("few"), many.alias("many")).filter(F.size("many") > 0)
    return met.join(members.select("rep", "digest"), "rep")


def link_apart(members: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Distinct (src, dst) of different components that may be similar.

    Where two sets meet at a shingle, they have no more in common before it than the shorter
    run of shingles there, and no more behind it than the shorter rest. And every bit in which
    their digests differ stands for a shingle that only one of them has.
    """
    rare = written(rare_shingles(members, percent), "rare-shingles")
    side = lambda name, first: rare.select(
        F.struct("size", F.col("rep").alias("id"), "label", "shared", "digest").alias(name), F.posexplode(first).alias(f"{name}_at", "shingle")
    )
    src, dst = F.col("src"), F.col("dst")
    in_order = F.struct(src["size"], src["id"]) < F.struct(dst["size"], dst["id"])
    common = F.least("src_at", "dst_at") + 1 + F.least(src["shared"] - F.col("src_at") - 1, dst["shared"] - F.col("dst_at") - 1)
    alike = (100 + percent) * common >= percent * (src["size"] + dst["size"])
    differ = sum((F.bit_count(src["digest"][w].bitwiseXOR(dst["digest"][w])) for w in range(DIGEST_WORDS)), F.lit(0))
    close = (100 + percent) * (src["size"] + dst["size"] - differ) >= 2 * percent * (src["size"] + dst["size"])
    met = side("src", "few").join(side("dst", "many"), "shingle").filter((src["label"] != dst["label"]) & in_order & alike & close)
    return met.select(src["id"].alias("src"), dst["id"].alias("dst")).distinct()


def link_representatives(documents: DataFrame, representatives: DataFrame) -> DataFrame:
    """(node, label): components of similar representatives, label the smallest."""
    entries = written(table_entries(representatives), "entries")
    involved = written(entries.groupBy("rep").agg(F.sum("members").alias("weight")), "involved")
    ids = involved.select(F.col("rep").alias("involved"))
    chosen = attach(documents.select("doc_id", "text"), ids, F.col("doc_id") == F.col("involved"), "left_semi")
    sets = written(shingle_sets(chosen).dropDuplicates(["doc_id"]), "shingles")
    first = F.min(F.struct((-F.col("weight")).alias("rank"), "rep"))
    pivots = entries.join(involved, "rep").groupBy("entry").agg(first["rep"].alias("dst"))
    links = written(verified(entries.join(pivots, "entry").filter("rep != dst").select(F.col("rep").alias("src"), "dst").distinct(), sets), "similar")

    def labelled(links: DataFrame) -> DataFrame:
        known = connected_components(links)
        own = involved.select(F.col("rep").alias("node"))
        return written(own.join(known, "node", "left").select("node", F.coalesce("label", "node").alias("label")), "homes")

    labels = labelled(links)
    placed = entries.join(labels.withColumnRenamed("node", "rep"), "rep")
    parted = placed.groupBy("entry").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a != b")
    apart = placed.join(parted, "entry", "left_semi").select("rep", "label").distinct()
    found = verified(link_apart(apart.join(sets.withColumnRenamed("doc_id", "rep"), "rep")), sets)
    return labelled(written(links.unionByName(found), "similar"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every document.

    `component_id` is the smallest id that a document reaches over links, itself included.
    Documents without words, and those with null text, have no shingles and no links. Repeated
    rows are linked with each other, and an empty table gives an empty result.
    """
    signed = checkpointed(signatures(documents))
    filled = signed.filter("n_shingles > 0")
    representatives = checkpointed(
        filled.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("rep"), F.min("collections").alias("collections"))
    )
    labels = link_representatives(documents, representatives).select(F.col("node").alias("rep"), "label")
    homes = representatives.join(labels, "rep", "left").select("n_shingles", "set_key", F.coalesce("label", "rep").alias("home"))
    return signed.join(homes, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("home", "doc_id").alias("component_id")
    )


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id.

    All columns stay, whatever their names. Repeated rows share an id, so they stay or go together.
    """
    later = checkpointed(near_duplicates(documents).filter("component_id != doc_id").select(F.col("doc_id").alias("later")))
    whole = documents.select(F.struct("*").alias("document"))
    return attach(whole, later, F.col("document.doc_id") == F.col("later"), "left_anti").select("document.*")
