"""Structured Streaming jobs over landing folders of event files."""
