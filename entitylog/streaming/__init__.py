"""Structured Streaming jobs: ingestion to the log, current state, merges and running counts."""
