"""Structured Streaming ingest of landing pages."""
