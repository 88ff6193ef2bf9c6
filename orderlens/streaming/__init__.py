"""Structured Streaming jobs: upload-line ingestion and customer activity."""
