"""Structured Streaming jobs that consume the rating stream."""
