"""Ingest, validate, profile and sample the landed card extracts."""
