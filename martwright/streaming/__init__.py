"""Structured Streaming jobs. All keep late-arriving rows and resume from their checkpoints."""
