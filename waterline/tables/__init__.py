"""Stored tables with atomic, append-only commits."""
