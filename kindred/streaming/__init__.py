"""Structured Streaming jobs over the forum comment dump."""
