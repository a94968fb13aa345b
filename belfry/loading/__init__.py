"""Ingestion of source data into stored tables. All loads are idempotent and safe to restart."""
