"""Structured Streaming jobs over the action feed arriving as Parquet files."""
