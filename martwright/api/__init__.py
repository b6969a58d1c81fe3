"""Ingest JSON API responses and build tables from their launch lists."""
