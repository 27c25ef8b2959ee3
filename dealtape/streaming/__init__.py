"""Structured Streaming jobs: ingestion, monitors and incrementally updated tables."""
