"""Structured Streaming jobs that consume the panel message topic."""
