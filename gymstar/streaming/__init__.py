"""Structured Streaming jobs that keep warehouse results current as rows arrive."""
