"""Data sources: the Parquet archive, streaming feeds and their message format."""
