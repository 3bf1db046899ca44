"""Endpoints: the feed landing folder, the topic and the document collection.

Each endpoint is a Spark format plus options. `transport="kafka"` and
`transport="mongodb"` need those connectors on the classpath; `transport="file"`
keeps the same columns in a Parquet folder, for offline runs and tests.
"""
