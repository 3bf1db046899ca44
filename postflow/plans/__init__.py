"""Jobs: the ingest and publish streams, and the reports over the stores.

Every job function takes a SparkSession and the folder holding the tables
(`<folder>/<name>.parquet`) and returns a DataFrame. Streaming jobs run a real
query over the tables as a file stream, with checkpoints and outputs in a new
folder under the session's `spark.checkpoint.dir`, and return what the sink holds.
"""
