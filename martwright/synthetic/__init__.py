"""Deterministic synthetic data: the same seed produces the same rows on any cluster."""
