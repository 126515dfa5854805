"""Structured Streaming jobs over landing files."""
