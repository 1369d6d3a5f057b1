"""Structured Streaming jobs over the order and scan feeds."""
