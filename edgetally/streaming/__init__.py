"""Structured Streaming jobs: continuous pull ingest and the raw-line rollup."""
