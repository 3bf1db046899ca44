"""postflow: streaming ingestion and analytics of a social-post feed on Spark.

The library moves posts from a community feed to a message topic and from the
topic into a document collection, and it reports on all three stores. Every
transform is a DataFrame -> DataFrame (or Column -> Column) function, so the
same code serves a Structured Streaming query and a batch backfill.
"""

__version__ = "0.1.0"
