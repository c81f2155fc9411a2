"""Structured Streaming forms of the ingestion and monitoring jobs."""
