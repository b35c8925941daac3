"""Structured Streaming jobs: keyed order ingest and exact daily order counts."""
