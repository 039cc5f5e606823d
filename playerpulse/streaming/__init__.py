"""Structured Streaming jobs over arriving sessions and payments."""
