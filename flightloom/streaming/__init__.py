"""Structured Streaming jobs that update stored tables as rows arrive."""
