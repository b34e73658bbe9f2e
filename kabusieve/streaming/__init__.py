"""Structured Streaming maintenance of the stored tables."""
