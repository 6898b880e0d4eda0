"""Structured Streaming jobs that keep archives and published tables up to date."""
