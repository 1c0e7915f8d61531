"""Structured Streaming jobs over the response log."""
