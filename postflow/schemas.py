"""Schemas of the feed, the topic envelope, the parsed post and the stored document."""

from pyspark.sql import types as T

# A raw feed row as the feed client returns it: author and community are nested objects.
SUBMISSION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("score", T.IntegerType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("subreddit", T.StructType([T.StructField("display_name", T.StringType())])),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The parsed post, in the order the ingest job declares its fields.
POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("num_comments", T.IntegerType()),
    ]
)
POST_FIELDS = [f.name for f in POST.fields]

# Keys of a published message, in the order the publisher writes them.
WIRE_FIELDS = ["id", "title", "author", "score", "num_comments", "subreddit"]

# One topic message as a topic reader returns it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One producer call as the producer's send log records it.
SEND_LOG = T.StructType(
    [
        T.StructField("send_id", T.LongType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

# A document of the collection. Older job versions wrote the clock as time_stamp.
STORED_POST = T.StructType(
    [T.StructField("_id", T.StringType())]
    + list(POST.fields)
    + [
        T.StructField("processing_time", T.TimestampType()),
        T.StructField("time_stamp", T.TimestampType()),
    ]
)

# Known communities.
SUBREDDIT = T.StructType(
    [
        T.StructField("display_name", T.StringType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("over18", T.BooleanType()),
        T.StructField("public_description", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "submissions": SUBMISSION,
    "messages": ENVELOPE,
    "send_log": SEND_LOG,
    "stored_posts": STORED_POST,
    "subreddits": SUBREDDIT,
}
