"""Structured Streaming versions of the ingest and flatten jobs."""
