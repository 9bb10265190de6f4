"""Structured Streaming jobs over landed pages and the message log."""
