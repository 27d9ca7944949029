"""Structured Streaming jobs: the collector, the ingest job and the live tables."""
