"""Structured Streaming jobs for ingestion, history and current tables, with exactly-once semantics across restarts."""
