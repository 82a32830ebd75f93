"""Structured Streaming jobs over the live landing folder."""
