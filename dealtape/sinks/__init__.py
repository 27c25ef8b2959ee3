"""Ingestion sinks: tables, archive, search documents, outboxes and rejects."""
