"""Starting streaming queries and running them until the input is consumed."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
    most_partitions: int | None = None,
) -> StreamingQuery:
    """Start `df` with a `foreachBatch` handler; progress is kept in `checkpoint`,
    so a restart on the same folder continues after the last committed batch.

    trigger: None for Spark's default, else e.g. {"availableNow": True} or
    {"processingTime": "2 seconds"}.
    most_partitions: into how many parts the query's shuffles and its state are dealt at
    most. Every micro-batch runs a task for each, however few rows it has. A restart
    keeps the number with which the checkpoint began.
    """
    writer = df.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if most_partitions is None:
        return writer.start()
    # A query keeps the settings that its session has at the start.
    conf, setting = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(setting)
    conf.set(setting, str(min(int(usual), most_partitions)))
    try:
        return writer.start()
    finally:
        conf.set(setting, usual)


def run_until_caught_up(query: StreamingQuery, available_now: bool = True) -> None:
    """Block until the query has consumed all input available at its start.

    An availableNow query stops by itself; any other is drained and stopped.
    A query failure is raised here.
    """
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query: StreamingQuery, n_batches: int, timeout_s: float = 600.0) -> None:
    """Let the query commit at least `n_batches` micro-batches, then stop it cleanly."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise query.exception()
        done = {p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0}
        if len(done) >= n_batches or not query.isActive:
            break
        time.sleep(0.2)
    else:
        query.stop()
        raise TimeoutError(f"fewer than {n_batches} micro-batches within {timeout_s:g} s")
    query.stop()
