"""Structured Streaming jobs: continuous ingestion, scan checks, rule alerts."""
