"""Structured Streaming versions of the ingest, aggregation and scoring jobs."""
