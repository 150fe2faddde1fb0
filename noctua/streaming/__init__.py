"""Structured Streaming jobs over landing rows arriving as files."""
