"""DataFrame -> DataFrame operators over the feed, the topic and the collection."""
