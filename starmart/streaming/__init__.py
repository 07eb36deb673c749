"""Structured Streaming jobs over the landing folder: ingest and continuously maintained views."""
