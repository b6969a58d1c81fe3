"""Models built on the marts: spend propensity, user segments, volume forecasts, anomaly scores."""
