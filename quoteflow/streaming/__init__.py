"""Structured Streaming forms of the ingestion and consumer jobs."""
