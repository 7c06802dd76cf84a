"""Structured Streaming jobs: windowed counts, ranked stores, ingest, feeds."""
