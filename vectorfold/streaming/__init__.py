"""Structured Streaming jobs over arriving vectors."""
