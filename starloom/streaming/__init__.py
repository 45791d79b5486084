"""Structured Streaming jobs: the continuous warehouse load and its counters."""
