"""Structured Streaming jobs that consume a topic of batched log messages."""
