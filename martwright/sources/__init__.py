"""Readers for Parquet tables, landed extract files, databases and HTTP services."""
