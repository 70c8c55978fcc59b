"""Structured Streaming jobs over the stream of view records."""
