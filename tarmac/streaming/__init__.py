"""Structured Streaming jobs over delivered flight files."""
