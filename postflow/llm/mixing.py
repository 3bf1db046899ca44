"""Mix sources to target weights by hash-threshold histograms.

Every document has a fixed hash. A source contributes whole passes over its documents plus
those documents whose hash lies below the source's threshold. The threshold is found from a
histogram of words by source and hash bucket: the bucket in which the running total crosses
the budget is cut into finer buckets, level by level, so no documents are ever sorted.
Thresholds are nested: a larger budget takes a superset of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.small import attach, checkpointed

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 10
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixing_hash(doc_id: Column) -> Column:
    """The non-negative hash, LEVELS * LEVEL_BITS wide, that thresholds are compared with."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - LEVELS * LEVEL_BITS)


def source_targets(totals: DataFrame, weights: Sequence[float], ceiling: float) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources in code-point order (null last) take `weights` in turn. Together they are to
    fill 100 % of all words, but none more than `ceiling` times its own size; what a full
    source leaves is shared by weight among the others. That is the level L at which the
    sum of min(ceiling * size, L * weight) equals all words.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1)),
    ).withColumn("limit", F.col("source_size") * F.lit(float(ceiling)))
    by_fullness = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = weighted.select(
        "*",
        F.row_number().over(by_fullness).alias("turn"),
        F.sum("source_size").over(everything).alias("all_words"),
        F.coalesce(F.sum("limit").over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum("weight").over(by_fullness.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"),
    ).withColumn("level", (F.col("all_words") - F.col("full")) / F.col("open_weight"))
    first = F.min(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct("turn", "level"))).over(everything)
    return levels.withColumn("final_level", F.coalesce(first["level"], F.lit(float("inf")))).select(
        "source",
        "source_size",
        F.least("limit", F.col("final_level") * F.col("weight")).alias("target"),
    )


def mixing_plan(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), ceiling: float = 3) -> DataFrame:
    """One row per source: source, source_size, target, passes, threshold.

    A document is taken `passes` times, and once more if its hash is below `threshold`.
    Documents with equal ids share their hash and are taken alike.
    """
    narrow = checkpointed(
        documents.select("source", word_count(F.col("text")).alias("size"), mixing_hash(F.col("doc_id")).alias("hash"))
    )
    top = (LEVELS - 1) * LEVEL_BITS
    cells = checkpointed(narrow.groupBy("source", F.shiftright("hash", top).alias("bucket")).agg(F.sum("size").alias("words")))
    plan = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, ceiling)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = plan.withColumn("passes", passes.cast("int")).withColumn(
        "budget", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))
    )
    plan = checkpointed(plan.withColumn("threshold", F.lit(0).cast("bigint")))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        if level:
            p = plan.select(F.col("source").alias("p_source"), "threshold")
            inside = attach(
                narrow,
                p,
                F.col("source").eqNullSafe(F.col("p_source"))
                & (F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("threshold", shift + LEVEL_BITS)),
            )
            cells = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        plan = checkpointed(_refine(plan, cells, shift, last=level == LEVELS - 1))
    return plan.drop("budget")


def _refine(plan: DataFrame, cells: DataFrame, shift: int, last: bool) -> DataFrame:
    """Move each source's threshold to the start of the bucket where its budget runs out."""
    order = Window.partitionBy("source").orderBy("bucket")
    running = cells.withColumn("through", F.sum("words").over(order))
    c = running.select(F.col("source").alias("c_source"), "bucket", "words", (F.col("through") - F.col("words")).alias("before"), "through")
    crossing = (F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("through"))
    found = plan.join(c, F.col("source").eqNullSafe(F.col("c_source")) & crossing, "left")
    start = F.shiftleft(F.col("bucket"), shift)
    if last:
        start = start + F.when(2 * (F.col("budget") - F.col("before")) > F.col("words"), 1).otherwise(0)
    return found.select(
        "source",
        "source_size",
        "target",
        "passes",
        F.when(F.col("bucket").isNull(), F.col("budget")).otherwise(F.col("budget") - F.col("before")).alias("budget"),
        F.coalesce(start, "threshold").alias("threshold"),
    )


def mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), ceiling: float = 3) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns the struct `document` (all input columns, whatever their names), `source_size`,
    `target` and `copies`. Null and empty texts have size 0 and do not move the totals. An
    empty table gives an empty result.
    """
    plan = mixing_plan(documents, weights, ceiling).withColumnRenamed("source", "plan_source")
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
    )
    joined = attach(rows, plan, F.col("document.source").eqNullSafe(F.col("plan_source")))
    below = mixing_hash(F.col("document.doc_id")) < F.col("threshold")
    return joined.select("document", "source_size", "target", (F.col("passes") + below.cast("int")).alias("copies"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), ceiling: float = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    taken = mix(documents, weights, ceiling).filter(F.col("copies") > 0)
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
