"""Incremental ingest of staged movement files as they arrive."""
