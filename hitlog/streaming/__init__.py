"""Incremental and Structured Streaming ingest of landed lines."""
