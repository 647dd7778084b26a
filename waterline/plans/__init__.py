"""End-to-end jobs: each reads the input tables and returns or stores its result."""
