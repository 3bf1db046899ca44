"""Each document with the one that follows it in id order, without a global sort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def block_starts(rows: DataFrame, id_col: str, blocks: int) -> list[int]:
    """Ids that cut the table into about `blocks` ranges of like row counts, ascending."""
    points = [i / blocks for i in range(1, blocks)] or [0.5]
    found = rows.agg(F.min(id_col), F.percentile_approx(id_col, points, max(10_000, 20 * blocks))).first()
    return sorted({found[0], *found[1]}) if found[0] is not None else []


def block_of(value: Column, starts: list[int]) -> Column:
    """Index of the range a value lies in, found in two short steps; -1 for null."""
    width = max(1, math.isqrt(len(starts)))
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]
    numbers = lambda xs: F.array(*[F.lit(x) for x in xs])
    upto = lambda xs: F.size(F.filter(xs, lambda s: s <= value))
    coarse = upto(numbers([g[0] for g in groups]))
    fine = F.element_at(F.array(*[numbers(g) for g in groups]), F.greatest(coarse, F.lit(1)))
    return F.when(value.isNull(), -1).otherwise((coarse - 1) * width + upto(fine) - 1)


def with_next(rows: DataFrame, id_col: str, carried: list[str], blocks: int) -> DataFrame:
    """Add `next`: a struct of the `carried` columns of the next row by ascending id.

    The last row gets the first one's. Rows without id come first; rows with equal ids are
    ordered by the carried columns. Every range of ids is ordered by itself and ends with a
    copy of the row that starts the following range.
    """
    starts = block_starts(rows, id_col, blocks)
    if not starts:
        return rows.withColumn("next", F.lead(F.struct(*carried)).over(Window.orderBy(*carried)))
    of = block_of(F.col(id_col), starts)
    heads = rows.filter(F.col(id_col).isin(starts)).groupBy(id_col).agg(F.min(F.struct(*carried)).alias("carried"))
    before = F.when(of == 0, F.array(F.lit(-1), F.lit(len(starts) - 1))).otherwise(F.array(of - 1))
    heads = heads.select(F.explode(before).alias("block"), F.lit(True).alias("copy"), id_col, "carried")
    own = rows.select(of.alias("block"), F.lit(False).alias("copy"), id_col, F.struct(*carried).alias("carried"))
    order = Window.partitionBy("block").orderBy("copy", id_col, "carried")
    found = own.unionByName(heads).withColumn("next", F.lead("carried").over(order)).filter("not copy")
    return found.select(id_col, "carried.*", "next")
