"""Structured Streaming jobs: continuous ingest, counts and CSV loading."""
