"""Structured Streaming jobs over inbox folders of arriving files."""
