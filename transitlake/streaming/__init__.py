"""Structured Streaming jobs over landing extract files."""
