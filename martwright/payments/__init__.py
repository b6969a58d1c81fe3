"""The keyed payment staging table: feed ingestion, change log, replicas and reports."""
