"""Structured Streaming jobs: continuous receipt ingest and daily demand."""
