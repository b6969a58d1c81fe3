"""The debit-card mart, with its data lake storage, data quality checks and aggregates."""
