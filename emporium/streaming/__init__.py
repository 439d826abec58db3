"""Structured Streaming jobs over arriving order-item files."""
