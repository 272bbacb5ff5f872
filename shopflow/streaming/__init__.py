"""Structured Streaming jobs over arriving behaviour and partner events."""
