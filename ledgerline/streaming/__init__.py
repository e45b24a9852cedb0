"""Structured Streaming jobs over fact files as they land."""
