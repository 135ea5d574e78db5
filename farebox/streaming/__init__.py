"""Structured Streaming versions of the raw ingest and the staging build."""
