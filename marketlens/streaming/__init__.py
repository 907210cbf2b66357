"""Continuous ingestion of saved search responses with Structured Streaming."""
