"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component.

    `edges` has columns src and dst of one orderable type. Every round points each label at
    its smallest neighbour, follows two pointers, and keeps only the edges that still join
    different labels. At least half of a path's labels go each time, so a path of n nodes
    takes about log2(n) rounds. It runs until no edge is left.
    """
    ordered = lambda df, a, b: written(df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct(), "links")
    links = ordered(edges, "src", "dst")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        parents = links.groupBy(F.col("b").alias("from")).agg(F.min("a").alias("to"))
        next_up = parents.select(F.col("from").alias("to"), F.col("to").alias("up"))
        jumps = written(parents.join(next_up, "to", "left").select("from", F.coalesce("up", "to").alias("to")), "jumps")
        moved = lambda df, column: df.join(jumps.withColumnRenamed("from", column), column, "left").withColumn(
            column, F.coalesce("to", column)
        ).drop("to")
        labels = written(moved(labels, "label").select("node", "label"), "labels")
        links = ordered(moved(moved(links, "a"), "b"), "a", "b")
    return labels
