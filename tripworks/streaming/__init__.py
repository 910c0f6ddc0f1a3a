"""Structured Streaming jobs over topics of JSON messages."""
