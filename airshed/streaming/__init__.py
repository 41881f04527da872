"""Incremental and streaming versions of the ingest and serving jobs."""
