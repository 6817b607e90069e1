"""Structured Streaming jobs: scoring arriving requests into the log, and
keeping the drift report current as log rows arrive."""
