"""Balanced label propagation: documents into shards, linked documents together.

Documents with equal texts are linked. They start on shards dealt by their id. Groups larger
than an eighth of a shard are placed first, the largest ahead, each whole on the fullest shard
with room for it. Only a group that no shard has room for is cut, into pieces that fill shards.
Then, in every round, each smaller group looks at its neighbours' shards and moves to the one
that holds most of its members and has room, or to another with room if none of them has.
Afterwards the shards are levelled, so that their row counts differ by one at most; unlinked
documents move first, as that cuts nothing.

The state is one row per link group and starting shard, so a group of copies never meets in
one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.small import checkpointed

BLOCKS = 256
ROW_BYTES = 16
LARGE = 8  # groups beyond this part of a shard are large, so there are at most LARGE a shard


def text_key(text: Column) -> Column:
    """A short key that equal texts share: length, CRC-32 and a 64-bit hash."""
    return F.concat_ws(":", F.octet_length(text), F.crc32(text), F.xxhash64(text))


def _per_shard(rows: DataFrame, n_shards: int) -> list[int]:
    """The sums of column n by shard: `n_shards` numbers on the driver."""
    found = {r["shard"]: int(r["n"]) for r in rows.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return [found.get(s, 0) for s in range(n_shards)]


def _starts(values: list[int]) -> list[int]:
    return [sum(values[:i]) for i in range(len(values))]


def _numbers(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def _at(values: list[int], shard: Column) -> Column:
    return F.element_at(_numbers(values), (shard + 1).cast("int"))


def _shares(total: int, n_shards: int) -> list[int]:
    """Row counts of even shards."""
    return [total // n_shards + (s < total % n_shards) for s in range(n_shards)]


def place_large(groups: dict[str, list[tuple[int, int]]], room: list[int]) -> list[tuple[str, int, int]]:
    """(group, start, shard) for groups of (start, n), the largest first; `room` shrinks."""
    size = {grp: sum(n for _, n in cells) for grp, cells in groups.items()}
    placed = []
    for grp in sorted(groups, key=lambda g: (-size[g], g)):
        fitting = [s for s, free in enumerate(room) if free >= size[grp]]
        # Without a shard for the whole group, its cells fill the emptiest one, then the next.
        to = min(fitting, key=lambda s: room[s]) if fitting else room.index(max(room))
        for start, n in sorted(groups[grp]):
            if room[to] < n:
                to = room.index(max(room))
            room[to] -= n
            placed.append((grp, start, to))
    return placed


def propagate(cells: DataFrame, room: list[int], max_rounds: int = 10) -> DataFrame:
    """Gather link groups on shards that have `room` for so many linked documents.

    `cells` has grp, start and n: how many members of a group began on a shard. Returns the
    cells with the `shard` they end on. A small group that finds no room keeps its members where
    they are, so stopping at `max_rounds` leaves a valid, merely less tidy, result.
    """
    n_shards = len(room)
    sized = checkpointed(cells.withColumn("members", F.sum("n").over(Window.partitionBy("grp"))))
    large = F.col("members") * LARGE > max(room)
    groups: dict[str, list[tuple[int, int]]] = {}
    # At most LARGE * n_shards groups with n_shards cells each, whatever the input.
    for r in sized.filter(large).collect():
        groups.setdefault(r["grp"], []).append((r["start"], r["n"]))
    room = list(room)
    homes = place_large(groups, room)
    schema = pa.schema([("grp", pa.string()), ("start", pa.int32()), ("shard", pa.int32())])
    fixed = cells.sparkSession.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, h)) for h in homes], schema))
    state = sized.filter(~large).select("grp", "start", "n", F.col("start").alias("shard"), F.lit(False).alias("settled"))
    for _ in range(max_rounds):
        free = [r - n for r, n in zip(room, _per_shard(state.filter("settled"), n_shards))]
        near = state.filter("not settled").groupBy("grp", "shard").agg(F.sum("n").alias("n"))
        wishes = (
            near.groupBy("grp")
            .agg(F.sum("n").alias("size"), F.collect_list(F.struct("n", F.xxhash64("grp", "shard").alias("tie"), "shard")).alias("near"))
            .withColumn("own", F.array_max(F.filter("near", lambda x: _at(free, x["shard"]) >= F.col("size")))["shard"])
            .withColumn("open", F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: _at(free, s) >= F.col("size")))
            .withColumn("other", F.get("open", F.pmod(F.xxhash64("grp"), F.greatest(F.size("open"), F.lit(1))).cast("int")))
            .withColumn("target", F.coalesce("own", "other"))
            .filter("target is not null")
            .withColumn("turn", (63 - F.floor(F.log2("size"))) * BLOCKS + F.pmod(F.xxhash64("grp"), F.lit(BLOCKS)))
        )
        wishes = checkpointed(wishes.select("grp", "size", "target", "turn"))
        turns = wishes.groupBy("target", "turn").agg(F.sum("size").alias("asked"))
        earlier = Window.partitionBy("target").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
        turns = turns.select("target", "turn", F.coalesce(F.sum("asked").over(earlier), F.lit(0)).alias("before"))
        within = Window.partitionBy("target", "turn").orderBy("grp")
        granted = (
            wishes.withColumn("through", F.sum("size").over(within))
            .join(turns, ["target", "turn"])
            .filter(F.col("before") + F.col("through") <= _at(free, F.col("target")))
            .select("grp", "target")
        )
        moved = state.join(granted, "grp", "left")
        state = checkpointed(
            moved.select("grp", "start", "n", F.coalesce("target", "shard").alias("shard"), (F.col("settled") | F.col("target").isNotNull()).alias("settled"))
        )
        if wishes.isEmpty():
            break
    return state.select("grp", "start", "shard").unionByName(fixed)


def level(placed: DataFrame, n_shards: int) -> DataFrame:
    """Give every row a shard and a gapless slot, with row counts at most one apart.

    `placed` has doc_id, linked and shard. What exceeds a shard's share, unlinked rows first,
    fills the gaps of the others in order.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)) + F.when(F.col("linked"), 0).otherwise(BLOCKS)
    rows = placed.withColumn("block", block)
    blocks = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    loads = _per_shard(blocks, n_shards)
    total = sum(loads)
    share = _shares(total, n_shards)
    extra_from = _starts([max(0, a - b) for a, b in zip(loads, share)])
    gaps = [max(0, b - a) for a, b in zip(loads, share)]
    gap_from = _starts(gaps)
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id")
    # At most n_shards * 2 * BLOCKS rows, whatever the input.
    rows = rows.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(blocks), ["shard", "block"])
    place = F.col("before") + F.col("place")
    rows = rows.withColumn("place", place).withColumn(
        "extra", F.when(F.col("place") >= _at(share, F.col("shard")), _at(extra_from, F.col("shard")) + F.col("place") - _at(share, F.col("shard")))
    )
    ends = _numbers([a + b for a, b in zip(gap_from, gaps)])
    to = F.when(F.col("extra").isNotNull(), F.size(F.filter(ends, lambda e: e <= F.col("extra"))))
    rows = rows.withColumn("to", to)
    slot = F.when(F.col("to").isNull(), F.col("place")).otherwise(_at(loads, F.col("to")) + F.col("extra") - _at(gap_from, F.col("to")))
    return rows.withColumn("slot", slot.cast("bigint")).withColumn("shard", F.coalesce("to", "shard").cast("int")).drop("block", "before", "place", "extra", "to", "linked")


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot.

    The size is that of the text in UTF-8 bytes and ROW_BYTES for the row itself.

    Null texts count as empty, and empty texts as equal. Rows with the same id are separate
    rows. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = checkpointed(
        documents.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            text_key(text).alias("grp"),
            F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int").alias("start"),
        )
    )
    cells = narrow.groupBy("grp", "start").agg(F.count("*").alias("n"))
    linked = cells.withColumn("members", F.sum("n").over(Window.partitionBy("grp"))).filter("members > 1").drop("members")
    homes = propagate(linked, _shares(narrow.count(), n_shards))
    placed = narrow.join(homes, ["grp", "start"], "left").select(
        "doc_id", "size", "text_crc32", F.col("shard").isNotNull().alias("linked"), F.coalesce("shard", "start").alias("shard")
    )
    return level(checkpointed(placed), n_shards)
