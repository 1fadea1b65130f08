"""Structured Streaming feeds over landed data."""
