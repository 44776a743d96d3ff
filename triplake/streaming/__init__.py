"""Structured Streaming jobs: file ingest into the lake and a live revenue report."""
