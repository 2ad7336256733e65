"""Structured Streaming jobs over app events."""
