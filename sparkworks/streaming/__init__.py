"""Structured Streaming jobs over folders of arriving sentence files."""
