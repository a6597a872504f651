"""Frozen, JSON-serialisable reduction settings and plans."""
