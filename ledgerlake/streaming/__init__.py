"""Structured Streaming jobs over arriving operations and feed lines."""
