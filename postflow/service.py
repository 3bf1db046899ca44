"""Keep a document collection up to date with a topic, until stopped.

    python -m postflow.service --checkpoint FOLDER --bootstrap-servers HOST:PORT --database NAME --collection NAME
    python -m postflow.service --checkpoint FOLDER --topic-path FOLDER --collection-path FOLDER --once

The first form reads a Kafka topic and appends to MongoDB, whose address is taken from the Spark
setting spark.mongodb.write.connection.uri, so that it is not seen among the processes. The
second form does the same with Parquet folders. A restart with the same checkpoint goes on where
the last run stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from postflow.plans.ingest import MAIN_TOPIC, append_to, ingest, store_in
from postflow.sources.topic import read_topic
from postflow.streaming.runner import run_until_caught_up


def _arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m postflow.service", description=__doc__.split("\n\n")[0])
    parser.add_argument("--checkpoint", required=True, help="shared folder for the progress of the stream")
    parser.add_argument("--topic", default=MAIN_TOPIC)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers", help="Kafka brokers")
    source.add_argument("--topic-path", help="folder of landed messages")
    sink = parser.add_mutually_exclusive_group(required=True)
    sink.add_argument("--collection", help="MongoDB collection; needs --database")
    sink.add_argument("--collection-path", help="Parquet folder that holds the collection")
    parser.add_argument("--database", help="MongoDB database")
    parser.add_argument("--on-error", choices=("fail", "skip"), default="fail", help="stop at a failed write, or lose the batch and go on")
    parser.add_argument("--max-per-trigger", type=int, help="messages (Kafka) or files in a micro-batch at most")
    parser.add_argument("--once", action="store_true", help="stop when all messages that are there have been read")
    args = parser.parse_args(argv)
    if args.collection and not args.database:
        parser.error("--collection needs --database")
    return args


def main(argv: list[str] | None = None) -> int:
    args = _arguments(argv)
    spark = SparkSession.builder.appName("postflow-service").getOrCreate()
    transport = "kafka" if args.bootstrap_servers else "file"
    messages = read_topic(
        spark, args.topic, transport, args.topic_path, bootstrap_servers=args.bootstrap_servers, max_per_trigger=args.max_per_trigger
    )
    sink = append_to(args.collection_path) if args.collection_path else store_in(args.database, args.collection)
    trigger = {"availableNow": True} if args.once else None
    run_until_caught_up(ingest(messages, sink, args.checkpoint, on_error=args.on_error, trigger=trigger))
    return 0


if __name__ == "__main__":
    sys.exit(main())
