"""Ingest, search and analyse securities trade messages with Spark."""

__version__ = "0.1.0"
