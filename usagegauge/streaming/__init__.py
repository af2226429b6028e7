"""Structured Streaming ingestion of the real-time event bus."""
