"""Structured Streaming versions of the ingest, validation and audit jobs."""
