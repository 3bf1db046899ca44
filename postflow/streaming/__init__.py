"""Structured Streaming building blocks: the micro-batch writer, query runner,
first-seen deduplication and changelog sinks for updated aggregates."""
