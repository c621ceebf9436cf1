"""Structured Streaming jobs over the action log, with restart-safe tables."""
