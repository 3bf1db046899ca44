"""Options handed to Spark's Kafka and MongoDB connectors.

These check the format options only; the connectors themselves are not on
this classpath, so nothing here shows that a broker or a database was reached.
"""

from postflow.sources.collection import collection_write_options
from postflow.sources.topic import topic_read_options, topic_write_options


def test_topic_source_reads_from_earliest_and_tolerates_expired_offsets():
    opts = topic_read_options("reddit", "broker:29092")
    assert opts == {
        "kafka.bootstrap.servers": "broker:29092",
        "subscribe": "reddit",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    capped = topic_read_options("reddit", "broker:29092", max_offsets_per_trigger=500, min_partitions=64)
    assert capped["maxOffsetsPerTrigger"] == "500" and capped["minPartitions"] == "64"


def test_topic_sink_waits_for_all_replicas_and_retries():
    opts = topic_write_options("reddit", "broker:29092")
    assert opts["kafka.acks"] == "all"
    assert opts["kafka.retries"] == "4"
    assert opts["kafka.retry.backoff.ms"] == "100"
    assert opts["topic"] == "reddit"


def test_collection_sink_names_database_and_collection():
    opts = collection_write_options("social", "posts", connectTimeoutMS=30000)
    assert opts == {"database": "social", "collection": "posts", "connectTimeoutMS": "30000"}
