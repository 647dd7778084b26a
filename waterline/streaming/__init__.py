"""Continuous maintenance of the read tables with Structured Streaming."""
