"""Structured Streaming versions of the labeling, counting and ingest jobs."""
