"""Structured Streaming jobs over landing files as they arrive."""
