"""Structured Streaming versions of the ingest, market and request jobs."""
