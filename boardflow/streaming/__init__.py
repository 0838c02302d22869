"""Structured Streaming jobs that commit each batch exactly once."""
