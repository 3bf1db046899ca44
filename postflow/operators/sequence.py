"""Ordered scans within a key that stay parallel when one key is huge.

A plain `Window.partitionBy(key).orderBy(t)` puts every row of a key into one
task. Here the order axis is cut into blocks: the scan runs per (key, block),
which splits a hot key over many tasks, and each block learns what precedes it
from a one-row-per-(key, block) summary. The summary grows with the span of
the order axis divided by the block width, not with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_blk"


def _block_of(order: Column, width: int) -> Column:
    return F.floor(order / F.lit(width)).cast("bigint")


def _order_number(df: DataFrame, order_col: str) -> Column:
    dtype = dict(df.dtypes)[order_col]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(order_col))
    return F.col(order_col).cast("bigint")


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carry: Sequence[str] = (),
    block_width: int = 60_000_000,
    prefix: str = "prev_",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `prev_<c>` for `order_col` and each `carry` column: the values of the
    row just before, in `order_col` order, within `keys` (null for the first).

    `block_width` is in the units of the order column (microseconds for a
    timestamp, so the default is one minute). Rows tied in `order_col` are
    ordered by the `tie_break` columns, else arbitrarily.
    """
    cols = [order_col, *carry]
    base = df.withColumn(_BLOCK, _block_of(_order_number(df, order_col), block_width))
    local = Window.partitionBy(*keys, _BLOCK).orderBy(order_col, *tie_break)
    scanned = base.select(
        "*",
        *[F.lag(c).over(local).alias(f"_lp_{c}") for c in cols],
        (F.row_number().over(local) == 1).alias("_first_in_block"),
    )
    last = F.max_by(F.struct(*cols), F.struct(order_col, *tie_break))
    summary = base.groupBy(*keys, _BLOCK).agg(last.alias("_last"))
    before = Window.partitionBy(*keys).orderBy(_BLOCK)
    summary = summary.select(*keys, _BLOCK, F.lag("_last").over(before).alias("_prev_block"))
    joined = scanned.join(summary, on=[*keys, _BLOCK], how="left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_first_in_block"), F.col("_prev_block")[c]).otherwise(F.col(f"_lp_{c}")).alias(prefix + c)
            for c in cols
        ],
    )
    return out


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_width: int = 60_000_000,
) -> DataFrame:
    """Add `out_col`: the last non-null `value_col` at or before each row, in
    `order_col` order within `keys`. Rows tied in `order_col` see each other's
    values only when the tie is broken in their favour, so callers should make
    the order strict where that matters.
    """
    base = df.withColumn(_BLOCK, _block_of(_order_number(df, order_col), block_width))
    local = Window.partitionBy(*keys, _BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    scanned = base.withColumn("_local", F.last(value_col, ignorenulls=True).over(local))
    summary = (
        base.where(F.col(value_col).isNotNull())
        .groupBy(*keys, _BLOCK)
        .agg(F.max_by(F.col(value_col), F.col(order_col)).alias("_block_last"))
    )
    # For every block of a key, the value carried in from the nearest earlier
    # block that has one: a scan over the small per-block table.
    blocks = base.select(*keys, _BLOCK).distinct()
    marks = blocks.join(summary, on=[*keys, _BLOCK], how="left")
    before = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select(*keys, _BLOCK, F.last("_block_last", ignorenulls=True).over(before).alias("_carried"))
    joined = scanned.join(marks, on=[*keys, _BLOCK], how="left")
    return joined.select(*df.columns, F.coalesce(F.col("_local"), F.col("_carried")).alias(out_col))
