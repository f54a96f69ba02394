"""Structured Streaming jobs over the message topic."""
