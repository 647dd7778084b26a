"""Readers for the input tables and other sources."""
