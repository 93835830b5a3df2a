"""Structured Streaming ingestion of request feeds."""
