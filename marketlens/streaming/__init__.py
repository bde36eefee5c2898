"""Structured Streaming jobs over topic records and event files."""
