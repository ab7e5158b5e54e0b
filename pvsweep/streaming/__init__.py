"""Structured Streaming jobs over readings as they arrive."""
