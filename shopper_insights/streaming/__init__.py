"""Structured Streaming jobs: exactly-once ingest of arriving files and continuously maintained aggregates."""
