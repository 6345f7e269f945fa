"""Structured Streaming versions of the exposure jobs."""
