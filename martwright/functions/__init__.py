"""Column expressions: strict parsers, JSON extraction, date arithmetic and seeded sampling."""
