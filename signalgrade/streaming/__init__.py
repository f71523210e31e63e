"""Structured Streaming jobs that keep results current as input rows arrive."""
